-- uses: property_sales
SELECT DISTINCT area_code, contract_month, count(*) OVER one_month AS n_contracts,
       avg(discount_rate) OVER one_month AS avg_discount_rate, avg(discount_rate) OVER three_months AS rate_3_months
FROM property_sales
WHERE property_type = 'マンション' AND built_year >= year(contract_date) - 10
WINDOW one_month AS (PARTITION BY area_code, contract_month),
       three_months AS (PARTITION BY area_code ORDER BY contract_month RANGE INTERVAL 2 MONTH PRECEDING)
QUALIFY row_number() OVER one_month = 1
