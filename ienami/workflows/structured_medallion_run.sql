-- uses: gold_market_linked_margin, gold_office_monthly_sales, gold_property_inventory, silver_contracts, silver_customers, silver_inquiries, silver_market_index, silver_offices, silver_properties
SELECT 'bz_offices' AS table_name, count(*) AS n_rows FROM raw_offices
UNION ALL SELECT 'bz_properties', count(*) FROM raw_properties
UNION ALL SELECT 'bz_customers', count(*) FROM raw_customers
UNION ALL SELECT 'bz_market_index', count(*) FROM raw_market_index
UNION ALL SELECT 'bz_inquiries', count(*) FROM raw_inquiries
UNION ALL SELECT 'bz_contracts', count(*) FROM raw_contracts
UNION ALL SELECT 'sl_offices', count(*) FROM silver_offices
UNION ALL SELECT 'sl_properties', count(*) FROM silver_properties
UNION ALL SELECT 'sl_customers', count(*) FROM silver_customers
UNION ALL SELECT 'sl_market_index', count(*) FROM silver_market_index
UNION ALL SELECT 'sl_inquiries', count(*) FROM silver_inquiries
UNION ALL SELECT 'sl_contracts', count(*) FROM silver_contracts
UNION ALL SELECT 'gd_office_monthly_sales', count(*) FROM gold_office_monthly_sales
UNION ALL SELECT 'gd_property_inventory', count(*) FROM gold_property_inventory
UNION ALL SELECT 'gd_market_linked_margin', count(*) FROM gold_market_linked_margin
