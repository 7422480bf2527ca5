-- uses: checked_properties
SELECT * EXCLUDE (updated_at, typed_year, typed_price, id_present, built_year_ok, position_ok, price_ok)
         REPLACE (typed_year AS built_year, typed_price AS listing_price)
FROM checked_properties
WHERE id_present AND built_year_ok AND position_ok AND price_ok
QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY updated_at DESC) = 1
