-- uses: land_price_distances, silver_properties
SELECT property_id, area_code, landprice_id, price_per_m2, assessment_price / floor_area / price_per_m2 AS gap_ratio
FROM silver_properties JOIN land_price_distances USING (property_id)
WHERE assessment_price > 0 AND floor_area > 0 AND survey = 'L01'
QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY distance_m, landprice_id) = 1
