-- uses: grid_cells
SELECT DISTINCT landprice_id, survey_year, survey, area_code, land_use, price_per_m2, lat, lng, cell_q, cell_r
FROM land_prices JOIN grid_cells USING (lat, lng)
WHERE price_per_m2 > 0 AND cell_level = 9
