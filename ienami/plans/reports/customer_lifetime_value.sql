-- uses: silver_contracts, silver_customers, silver_inquiries
SELECT customer_id, count(*) FILTER (kind = 'inquiry') AS n_inquiries,
       count(*) FILTER (kind = 'contract') AS n_contracts, coalesce(sum(commission), 0)::BIGINT AS lifetime_commission,
       n_contracts >= 2 AS repeat_buyer, greatest(first_contact_date, max(day)) AS last_contact_date,
       coalesce(last_contact_date < DATE '2025-01-01', true) AS dormant
FROM silver_customers
LEFT JOIN (
    SELECT 'contract' AS kind, customer_id, contract_date AS day, commission FROM silver_contracts
    UNION ALL
    SELECT 'inquiry', customer_id, inquiry_date, NULL FROM silver_inquiries
) USING (customer_id)
GROUP BY customer_id, first_contact_date
