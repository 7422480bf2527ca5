-- uses: property_sales
SELECT area_code, count(*) FILTER (walk_minutes <= 5) AS n_near, count(*) FILTER (walk_minutes > 15) AS n_far,
       avg(settled_price) FILTER (walk_minutes <= 5) AS avg_near_price,
       avg(settled_price) FILTER (walk_minutes > 15) AS avg_far_price, avg_near_price - avg_far_price AS price_gap
FROM property_sales
GROUP BY area_code
HAVING n_near + n_far > 0
