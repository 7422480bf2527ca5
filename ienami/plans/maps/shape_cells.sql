-- uses: grid_levels, shape_edges, usable_shapes
-- The cells whose centres lie inside: fine ones for zones, medium ones for the mesh.
WITH grid_rows AS (
    SELECT source, id, min_lng, max_lng, lng_step, lat_step,
           unnest(generate_series(floor((min_lat - 35) / lat_step)::BIGINT,
                                  ceil((max_lat - 35) / lat_step)::BIGINT)) AS cell_r
    FROM usable_shapes JOIN grid_levels ON cell_level = if(source = 'zone', 9, 8)
    WHERE source = 'zone' OR layer = 'mesh'
), centres AS (
    SELECT *, 35 + cell_r * lat_step AS lat, 139 + (cell_q + cell_r / 2) * lng_step AS lng
    FROM (
        SELECT *, unnest(generate_series(floor((min_lng - 139) / lng_step - cell_r / 2)::BIGINT,
                                         ceil((max_lng - 139) / lng_step - cell_r / 2)::BIGINT)) AS cell_q
        FROM grid_rows
    )
)
SELECT source, id, cell_q, cell_r
FROM centres JOIN shape_edges USING (source, id)
WHERE (y1 > lat) <> (y2 > lat) AND lng < x1 + (x2 - x1) * (lat - y1) / nullif(y2 - y1, 0)
GROUP BY ALL
HAVING count(*) % 2 = 1
