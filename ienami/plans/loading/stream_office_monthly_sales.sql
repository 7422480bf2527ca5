-- uses: silver_contracts
SELECT office_id, date_trunc('month', contract_date)::DATE AS sales_month, count(*) AS n_contracts,
       sum(settled_price)::BIGINT AS total_settled_price, sum(commission)::BIGINT AS total_commission
FROM silver_contracts
WHERE office_id IS NOT NULL
GROUP BY ALL
