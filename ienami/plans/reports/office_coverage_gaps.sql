-- uses: property_cells, silver_inquiries, silver_offices
WITH demand AS (
    SELECT cell_q, cell_r, centre_lat, centre_lng, count(*) AS n_inquiries
    FROM silver_inquiries JOIN property_cells USING (property_id)
    WHERE cell_level = 8
    GROUP BY ALL
), closest AS (
    SELECT cell_q, cell_r, n_inquiries, office_id AS nearest_office_id,
           2 * 6371008.8e0 * asin(sqrt(sin(radians(lat - centre_lat) / 2) ^ 2
               + cos(radians(centre_lat)) * cos(radians(lat)) * sin(radians(lng - centre_lng) / 2) ^ 2)) AS distance_m
    FROM demand LEFT JOIN silver_offices ON lat IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cell_q, cell_r ORDER BY distance_m, office_id) = 1
)
SELECT *, rank() OVER (ORDER BY n_inquiries DESC) AS gap_rank
FROM closest
WHERE distance_m IS NULL OR distance_m > 3000
