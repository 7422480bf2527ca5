-- uses: grid_levels, usable_shapes
-- The cell of every position in the tables at every level, by trying all centres around it.
WITH positions AS (
    SELECT lat, lng FROM raw_properties
    UNION SELECT lat, lng FROM land_prices
    UNION SELECT lat, lng FROM map_places WHERE kind = 'station'
    UNION SELECT (min_lat + max_lat) / 2, (min_lng + max_lng) / 2 FROM usable_shapes WHERE layer = 'mesh'
), tried AS (
    SELECT *, round((lat - 35) / lat_step)::BIGINT + dr AS cell_r,
           round((lng - 139) / lng_step - cell_r / 2)::BIGINT + dq AS cell_q
    FROM (SELECT * FROM positions WHERE lat BETWEEN 20 AND 46 AND lng BETWEEN 122 AND 154),
         grid_levels, range(-1, 2) a(dq), range(-1, 2) b(dr)
)
SELECT lat, lng, cell_level, cell_q, cell_r, 35 + cell_r * lat_step AS centre_lat,
       139 + (cell_q + cell_r / 2) * lng_step AS centre_lng
FROM tried
QUALIFY 1 = row_number() OVER (
    PARTITION BY lat, lng, cell_level
    ORDER BY (((lng - 139) / lng_step - cell_q - cell_r / 2) * width) ^ 2
             + (((lat - 35) / lat_step - cell_r) * height) ^ 2, cell_q, cell_r)
