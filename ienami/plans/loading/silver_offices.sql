SELECT office_id, office_name, business_type, prefecture, municipality,
       if(lat BETWEEN 20 AND 46 AND lng BETWEEN 122 AND 154, lat, NULL) AS lat,
       if(lat BETWEEN 20 AND 46 AND lng BETWEEN 122 AND 154, lng, NULL) AS lng
FROM raw_offices
WHERE office_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY office_id ORDER BY updated_at DESC) = 1
