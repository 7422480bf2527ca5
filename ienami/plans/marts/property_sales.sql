-- uses: silver_contracts, silver_properties
-- Contracts of known properties.
SELECT c.*, date_trunc('month', contract_date)::DATE AS contract_month,
       discount_amount / c.listing_price AS discount_rate, property_type, area_code, walk_minutes, built_year
FROM silver_contracts c JOIN silver_properties USING (property_id)
