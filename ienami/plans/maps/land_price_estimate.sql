-- uses: land_price_distances, property_cells, silver_properties
WITH candidates AS (
    SELECT d.*, greatest(abs(d.cell_q - c.cell_q), abs(d.cell_r - c.cell_r),
                         abs(d.cell_q - c.cell_q + d.cell_r - c.cell_r))::INT AS ring
    FROM land_price_distances d JOIN property_cells c USING (property_id)
    WHERE cell_level = 9 AND ring <= 10
), used AS (
    SELECT * FROM candidates
    QUALIFY ring = min(ring) OVER (PARTITION BY property_id)
        AND row_number() OVER (PARTITION BY property_id ORDER BY ring, distance_m, survey, landprice_id) <= 3
)
SELECT property_id, ring, count(ring)::INT AS n_points, min(distance_m) AS nearest_m,
       min(price_per_m2) AS min_price, max(price_per_m2) AS max_price,
       sum(price_per_m2 / (distance_m + 1)) / sum(1 / (distance_m + 1)) AS estimated_price,
       if(assessment_price > 0 AND floor_area > 0, assessment_price / floor_area / estimated_price, NULL) AS gap_ratio,
       if(ring IS NULL, 'no_landprice_within_2km', NULL) AS null_reason
FROM silver_properties LEFT JOIN used USING (property_id)
GROUP BY property_id, ring, assessment_price, floor_area
