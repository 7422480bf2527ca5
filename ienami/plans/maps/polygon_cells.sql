-- uses: shape_cells, usable_shapes
SELECT polygon_id, cell_q, cell_r, layer, count(cell_q) OVER (PARTITION BY polygon_id) AS n_cells,
       n_cells < 3 AS fallback
FROM usable_shapes LEFT JOIN shape_cells USING (source, id)
WHERE source = 'zone'
