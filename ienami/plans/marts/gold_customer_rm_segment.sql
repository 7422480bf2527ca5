-- uses: silver_contracts, silver_customers, silver_inquiries
SELECT customer_id, n_contracts, total_settled_price, greatest(last_bought, last_asked) AS last_contact_date,
       date_diff('month', last_contact_date, DATE '2026-01-05')::INT AS months_since_contact,
       CASE WHEN months_since_contact <= 3 THEN 'active' WHEN months_since_contact <= 12 THEN 'cooling'
            ELSE 'dormant' END || if(total_settled_price >= 100000000, '_high', '_low') AS rm_segment
FROM silver_customers
JOIN (
    SELECT customer_id, count(*) AS n_contracts, sum(settled_price)::BIGINT AS total_settled_price,
           max(contract_date) AS last_bought
    FROM silver_contracts
    GROUP BY ALL
) USING (customer_id)
LEFT JOIN (SELECT customer_id, max(inquiry_date) AS last_asked FROM silver_inquiries GROUP BY ALL) USING (customer_id)
