-- uses: shape_edges, usable_shapes
SELECT source, id, abs(sum((x1 - min_lng) * (y2 - min_lat) - (x2 - min_lng) * (y1 - min_lat))) / 2
                   * (6371008.8e0 * pi() / 180) ^ 2 * cos(radians(35)) AS area_m2,
       sum(sqrt(((x2 - x1) * cos(radians(35))) ^ 2 + (y2 - y1) ^ 2)) * 6371008.8e0 * pi() / 180 AS perimeter_m
FROM shape_edges JOIN usable_shapes USING (source, id)
GROUP BY source, id
