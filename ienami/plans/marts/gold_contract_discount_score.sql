-- uses: property_sales, silver_contracts, silver_properties
SELECT contract_id, c.office_id, property_id, customer_id, discount_amount / c.listing_price AS discount_rate,
       coalesce(n, 0) AS n_peers, mean AS peer_avg_rate,
       (discount_rate - mean) / if(spread > 0, spread, 'infinity'::DOUBLE) + 0e0 AS discount_score
FROM silver_contracts c
LEFT JOIN silver_properties USING (property_id)
LEFT JOIN (
    SELECT area_code, property_type, count(discount_rate) AS n, avg(discount_rate) AS mean,
           stddev_pop(discount_rate) AS spread
    FROM property_sales
    GROUP BY ALL
) USING (area_code, property_type)
