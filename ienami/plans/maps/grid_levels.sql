-- The spacing of hexagon centres in metres (width, height) and in degrees (lng_step, lat_step).
SELECT cell_level, edge * sqrt(3) AS width, edge * 1.5e0 AS height,
       width / (6371008.8e0 * pi() / 180 * cos(radians(35))) AS lng_step,
       height / (6371008.8e0 * pi() / 180) AS lat_step
FROM (VALUES (6, 3700), (8, 531), (9, 201)) levels(cell_level, edge)
