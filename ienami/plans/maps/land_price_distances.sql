-- uses: silver_land_prices, silver_properties
-- Every property with every land price point of 2025 within two kilometres.
SELECT property_id, l.* EXCLUDE (area_code),
       2 * 6371008.8e0 * asin(sqrt(sin(radians(l.lat - p.lat) / 2) ^ 2
           + cos(radians(p.lat)) * cos(radians(l.lat)) * sin(radians(l.lng - p.lng) / 2) ^ 2)) AS distance_m
FROM silver_properties p JOIN silver_land_prices l ON l.lat BETWEEN p.lat - 0.02 AND p.lat + 0.02
WHERE survey_year = 2025 AND distance_m <= 2000
