-- uses: silver_polygons, touching_zones
WITH RECURSIVE fragments AS (
    SELECT polygon_id, class_code FROM silver_polygons WHERE layer = 'flood' AND scenario = '想定最大規模'
), reached(polygon_id, other_id) AS (
    SELECT polygon_id, polygon_id FROM fragments
    UNION
    SELECT reached.polygon_id, b_id
    FROM reached JOIN touching_zones ON a_id = other_id JOIN fragments ON fragments.polygon_id = b_id
)
SELECT reached.polygon_id, min(other_id) AS district_id, count(*) AS n_polygons, max(class_code) AS deepest_rank
FROM reached JOIN fragments ON fragments.polygon_id = other_id
GROUP BY ALL
