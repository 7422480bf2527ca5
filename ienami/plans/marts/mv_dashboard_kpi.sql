-- uses: silver_contracts
SELECT date_trunc('month', contract_date)::DATE AS report_month, office_id, count(*) AS n_contracts,
       sum(settled_price)::BIGINT AS total_settled_price, avg(settled_price) AS avg_settled_price,
       avg(commission / settled_price) AS avg_commission_rate
FROM silver_contracts
GROUP BY ALL
