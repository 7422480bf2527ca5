-- uses: land_price_distances
SELECT property_id,
       (row_number() OVER (PARTITION BY property_id ORDER BY distance_m, survey, landprice_id))::INT AS nearness,
       survey, landprice_id, price_per_m2, distance_m
FROM land_price_distances
QUALIFY nearness <= 3
