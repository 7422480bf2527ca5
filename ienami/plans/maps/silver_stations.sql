-- uses: grid_cells
SELECT place_id AS station_id, regexp_replace(place_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS station_name,
       pref_code, line_name, rail_company, lat, lng, cell_q, cell_r
FROM map_places JOIN grid_cells USING (lat, lng)
WHERE kind = 'station' AND pref_code IN ('11', '12', '13', '14', '23', '27', '40') AND cell_level = 9
