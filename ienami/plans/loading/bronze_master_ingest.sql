SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_nulls,
       count(DISTINCT cell) AS n_distinct
FROM (
    SELECT 'raw_offices' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_offices) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_properties', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_properties) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_customers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_market_index', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_market_index) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
GROUP BY ALL
