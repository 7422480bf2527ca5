-- uses: banded_customers, gold_customer_rm_segment
SELECT CASE grouping(rm_segment, age_band)
           WHEN 0 THEN 'all' WHEN 1 THEN 'segment' WHEN 2 THEN 'age_gender' ELSE 'total' END AS grain,
       rm_segment, life_stage, age_band, gender, count(*) AS n_customers,
       count(*) / (SELECT nullif(count(*), 0) FROM banded_customers) AS share,
       avg(total_settled_price) AS avg_total_settled_price, avg(n_contracts) AS avg_n_contracts
FROM banded_customers LEFT JOIN gold_customer_rm_segment USING (customer_id)
GROUP BY GROUPING SETS ((rm_segment, life_stage, age_band, gender), (rm_segment), (age_band, gender), ())
