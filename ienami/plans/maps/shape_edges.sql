-- uses: usable_shapes
SELECT source, id, layer, a.lng AS x1, a.lat AS y1, b.lng AS x2, b.lat AS y2
FROM (
    SELECT source, id, layer, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (SELECT source, id, layer, unnest(rings) AS ring FROM usable_shapes)
)
