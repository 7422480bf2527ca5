-- uses: silver_land_prices
SELECT area_code, survey_year, count(*) FILTER (survey = 'L01') AS n_l01, count(*) FILTER (survey = 'L02') AS n_l02,
       avg(price_per_m2) AS avg_price_per_m2,
       100 * avg(price_per_m2) / arg_min(avg(price_per_m2), survey_year) OVER (PARTITION BY area_code) AS land_index
FROM silver_land_prices
WHERE area_code IS NOT NULL
GROUP BY area_code, survey_year
