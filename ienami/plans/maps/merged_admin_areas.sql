-- uses: shape_edges, shape_measures, usable_shapes
-- Everything about a dissolved municipality but its representative point, which is only required to lie inside.
WITH pieces AS (
    SELECT * FROM usable_shapes WHERE source = 'area' AND layer = 'admin' AND area_code IS NOT NULL
), outline AS (
    SELECT area_code
    FROM pieces JOIN shape_edges USING (source, id)
    WHERE [x1, y1] <> [x2, y2]
    GROUP BY area_code, least([x1, y1], [x2, y2]), greatest([x1, y1], [x2, y2])
    HAVING count(*) % 2 = 1
)
SELECT area_code AS admin_code, min(municipality) AS municipality, count(*) AS n_pieces,
       (SELECT count(*) FROM outline WHERE outline.area_code = pieces.area_code) AS n_edges, sum(area_m2) AS area_m2
FROM pieces JOIN shape_measures USING (source, id)
GROUP BY area_code
