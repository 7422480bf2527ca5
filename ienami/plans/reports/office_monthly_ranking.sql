-- uses: silver_contracts, silver_offices, stream_office_monthly_sales
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(contract_date)), max(contract_date)::TIMESTAMP,
                                  INTERVAL 1 MONTH))::DATE AS sales_month
    FROM silver_contracts
), counts AS (
    SELECT office_id, sales_month, coalesce(n_contracts, 0) AS n_contracts
    FROM (FROM silver_offices, months) LEFT JOIN stream_office_monthly_sales USING (office_id, sales_month)
), changes AS (
    SELECT *, (rank() OVER (PARTITION BY sales_month ORDER BY n_contracts DESC))::INT AS month_rank,
           n_contracts - lag(n_contracts) OVER (PARTITION BY office_id ORDER BY sales_month) AS month_change
    FROM counts
)
SELECT *, coalesce(month_change < 0 AND lag(month_change) OVER (PARTITION BY office_id ORDER BY sales_month) < 0,
                   false) AS declining
FROM changes
