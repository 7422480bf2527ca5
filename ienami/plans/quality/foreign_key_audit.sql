-- uses: silver_contracts, silver_customers, silver_inquiries, silver_offices, silver_properties
WITH used AS (
    SELECT 'silver_properties' AS child_table, 'office_id' AS child_column, office_id AS id FROM silver_properties
    UNION ALL
    SELECT 'silver_customers', 'registered_office_id', registered_office_id FROM silver_customers
    UNION ALL
    SELECT 'silver_inquiries', unnest(['customer_id', 'office_id', 'property_id']),
           unnest([customer_id, office_id, property_id])
    FROM silver_inquiries
    UNION ALL
    SELECT 'silver_contracts', unnest(['inquiry_id', 'customer_id', 'office_id', 'property_id']),
           unnest([inquiry_id, customer_id, office_id, property_id])
    FROM silver_contracts
), known AS (
    SELECT 'office_id' AS parent_column, office_id AS known_id FROM silver_offices
    UNION ALL SELECT 'customer_id', customer_id FROM silver_customers
    UNION ALL SELECT 'property_id', property_id FROM silver_properties
    UNION ALL SELECT 'inquiry_id', inquiry_id FROM silver_inquiries
)
SELECT child_table, child_column, count(*) AS n_rows, count(*) - count(id) AS n_null,
       count(id) FILTER (known_id IS NULL) AS n_orphans, count(DISTINCT id) FILTER (known_id IS NULL) AS n_missing_keys
FROM used LEFT JOIN known ON parent_column = replace(child_column, 'registered_', '') AND known_id = id
GROUP BY ALL
