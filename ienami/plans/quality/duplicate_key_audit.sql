WITH keyed AS (
    SELECT 'raw_offices' AS table_name, office_id::VARCHAR AS id, t::VARCHAR AS content
    FROM (SELECT * EXCLUDE (updated_at) FROM raw_offices) t
    UNION ALL
    SELECT 'raw_properties', property_id::VARCHAR, t::VARCHAR FROM (SELECT * EXCLUDE (updated_at) FROM raw_properties) t
    UNION ALL
    SELECT 'raw_customers', customer_id::VARCHAR, t::VARCHAR FROM (SELECT * EXCLUDE (updated_at) FROM raw_customers) t
    UNION ALL
    SELECT 'raw_market_index', index_month || '|' || area_code || '|' || property_type, t::VARCHAR
    FROM (SELECT * EXCLUDE (updated_at) FROM raw_market_index) t
    UNION ALL
    SELECT 'raw_inquiries', inquiry_id::VARCHAR, t::VARCHAR
    FROM (SELECT * EXCLUDE (updated_at, drop_date) FROM raw_inquiries) t
    UNION ALL
    SELECT 'raw_contracts', contract_id::VARCHAR, t::VARCHAR
    FROM (SELECT * EXCLUDE (updated_at, drop_date) FROM raw_contracts) t
    UNION ALL
    SELECT 'zone_polygons', polygon_id::VARCHAR, t::VARCHAR FROM zone_polygons t
    UNION ALL
    SELECT 'land_prices', landprice_id || '|' || survey_year || '|' || survey, t::VARCHAR FROM land_prices t
)
SELECT table_name, sum(n)::BIGINT AS n_rows, sum(if(id IS NULL, n, 0))::BIGINT AS n_null_key_rows,
       count(id) AS n_keys, count(id) FILTER (n > 1) AS n_repeated_keys,
       count(id) FILTER (contents > 1) AS n_conflicting_keys
FROM (SELECT table_name, id, count(*) AS n, count(DISTINCT content) AS contents FROM keyed GROUP BY ALL)
GROUP BY ALL
