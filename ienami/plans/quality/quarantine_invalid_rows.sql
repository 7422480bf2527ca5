-- uses: checked_contracts, checked_inquiries, checked_properties
SELECT * FROM (
    SELECT 'raw_properties' AS table_name, property_id AS record_id, updated_at, NULL::DATE AS drop_date,
           concat_ws(',', if(built_year_ok, NULL, 'built_year_ok'), if(id_present, NULL, 'id_present'),
                     if(position_ok, NULL, 'position_ok'), if(price_ok, NULL, 'price_ok')) AS failed_rules
    FROM checked_properties
    UNION ALL
    SELECT 'raw_inquiries', inquiry_id, updated_at, drop_date,
           concat_ws(',', if(date_ok, NULL, 'date_ok'), if(id_present, NULL, 'id_present'),
                     if(stage_ok, NULL, 'stage_ok'))
    FROM checked_inquiries
    UNION ALL
    SELECT 'raw_contracts', contract_id, updated_at, drop_date,
           concat_ws(',', if(date_ok, NULL, 'date_ok'), if(id_present, NULL, 'id_present'),
                     if(price_ok, NULL, 'price_ok'), if(within_listing, NULL, 'within_listing'))
    FROM checked_contracts
)
WHERE failed_rules <> ''
