-- uses: property_hazards, property_sales
SELECT hazard_type, count(*) AS n_contracts, count(DISTINCT (area_code, property_type)) AS n_strata,
       avg(discount_rate) AS avg_discount_rate, avg(baseline) AS avg_baseline_rate,
       avg(discount_rate) - avg(baseline) AS extra_discount
FROM (
    SELECT *, avg(discount_rate) FILTER (hazard_type = 'ハザードなし')
                  OVER (PARTITION BY area_code, property_type) AS baseline
    FROM property_sales JOIN property_hazards USING (property_id)
    WHERE area_code IS NOT NULL AND property_type IS NOT NULL AND discount_rate IS NOT NULL
)
WHERE hazard_type <> 'ハザードなし' AND baseline IS NOT NULL
GROUP BY hazard_type
