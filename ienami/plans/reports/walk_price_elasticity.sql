-- uses: property_sales
SELECT property_type, count(*) AS n_contracts,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS elasticity,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
FROM (SELECT property_type, ln(walk_minutes) AS x, ln(settled_price) AS y FROM property_sales WHERE walk_minutes > 0)
GROUP BY property_type
