-- uses: silver_properties, silver_stations
WITH distances AS (
    SELECT property_id, station_id,
           2 * 6371008.8e0 * asin(sqrt(sin(radians(s.lat - p.lat) / 2) ^ 2
               + cos(radians(p.lat)) * cos(radians(s.lat)) * sin(radians(s.lng - p.lng) / 2) ^ 2)) AS metres
    FROM silver_properties p, silver_stations s
), closest AS (
    SELECT property_id, min((metres, station_id))[2] AS station_id, min(metres) AS metres
    FROM distances
    GROUP BY property_id
)
SELECT property_id, station_id, station_name, line_name, metres AS station_distance_m,
       ceil(metres / 80)::INT AS station_walk_minutes
FROM silver_properties LEFT JOIN closest USING (property_id) LEFT JOIN silver_stations USING (station_id)
