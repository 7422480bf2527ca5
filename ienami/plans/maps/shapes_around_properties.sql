-- uses: shape_edges, silver_properties, usable_shapes
SELECT property_id, source, id
FROM (
    SELECT DISTINCT property_id, lat, lng, source, id
    FROM silver_properties
    JOIN usable_shapes ON lat BETWEEN min_lat AND max_lat AND lng BETWEEN min_lng AND max_lng
    WHERE source = 'zone' OR layer = 'admin'
) JOIN shape_edges USING (source, id)
GROUP BY ALL
HAVING count(*) FILTER ((y1 > lat) <> (y2 > lat) AND lng < x1 + (x2 - x1) * (lat - y1) / nullif(y2 - y1, 0)) % 2 = 1
