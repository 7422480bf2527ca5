SELECT *, list_min(lngs) AS min_lng, list_min(lats) AS min_lat, list_max(lngs) AS max_lng, list_max(lats) AS max_lat
FROM (
    SELECT *, [v.lng FOR v IN flatten(rings)] AS lngs, [v.lat FOR v IN flatten(rings)] AS lats
    FROM (
        SELECT DISTINCT 'zone' AS source, polygon_id AS id, * FROM zone_polygons
        UNION ALL BY NAME
        SELECT 'area' AS source, shape_id AS id, * FROM area_polygons
    )
    WHERE pref_code IN ('11', '12', '13', '14', '23', '27', '40') AND len(rings) > 0
      AND len(rings) = len([r FOR r IN rings IF len(r) >= 4 AND r[1].lng = r[-1].lng AND r[1].lat = r[-1].lat])
)
WHERE len(lats) = len([y FOR y IN lats IF y BETWEEN 20 AND 46])
  AND len(lngs) = len([x FOR x IN lngs IF x BETWEEN 122 AND 154])
