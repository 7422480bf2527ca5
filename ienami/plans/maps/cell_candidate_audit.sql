-- uses: polygon_cells, property_cells, property_zone_matches
WITH found AS (
    SELECT m.layer, c.fallback,
           coalesce(min(greatest(abs(c.cell_q - p.cell_q), abs(c.cell_r - p.cell_r),
                                 abs(c.cell_q - p.cell_q + c.cell_r - p.cell_r))), 2) AS steps
    FROM property_zone_matches m JOIN property_cells p USING (property_id) JOIN polygon_cells c USING (polygon_id)
    WHERE cell_level = 9
    GROUP BY property_id, polygon_id, m.layer, c.fallback
)
SELECT layer, n_polygons, n_fallback, count(steps) AS n_matches, count(*) FILTER (steps = 0) AS n_same_cell,
       count(*) FILTER (steps = 1) AS n_neighbour, count(*) FILTER (steps > 1 AND fallback) AS n_by_fallback,
       count(*) FILTER (steps > 1 AND NOT fallback) AS n_missed
FROM (
    SELECT layer, count(DISTINCT polygon_id) AS n_polygons, count(DISTINCT polygon_id) FILTER (fallback) AS n_fallback
    FROM polygon_cells
    GROUP BY ALL
) LEFT JOIN found USING (layer)
GROUP BY ALL
