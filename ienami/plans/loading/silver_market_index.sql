SELECT * EXCLUDE (updated_at)
FROM raw_market_index
WHERE index_month IS NOT NULL AND area_code IS NOT NULL AND property_type IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY index_month, area_code, property_type ORDER BY updated_at DESC) = 1
