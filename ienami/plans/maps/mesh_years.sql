-- uses: usable_shapes
SELECT source, id, mesh_code, (min_lat + max_lat) / 2 AS lat, (min_lng + max_lng) / 2 AS lng,
       entry.forecast_year AS forecast_year, sum(entry.population)::BIGINT AS population
FROM (SELECT *, unnest(forecasts) AS entry FROM usable_shapes WHERE source = 'area' AND layer = 'mesh')
WHERE entry.forecast_year IS NOT NULL
GROUP BY ALL
