-- uses: silver_properties
SELECT role, property_id,
       CASE WHEN role = 'admin' OR address IS NULL THEN address
            WHEN contains(address, '丁目') THEN left(address, strpos(address, '丁目') + 1) || '***'
            WHEN regexp_matches(address, '[0-9０-９]') THEN regexp_extract(address, '^[^0-9０-９]*') || '***'
            ELSE '***' END AS address,
       if(role = 'admin', lat, NULL) AS lat, if(role = 'admin', lng, NULL) AS lng
FROM (SELECT *, unnest(['admin', 'analyst', 'viewer']) AS role FROM silver_properties)
