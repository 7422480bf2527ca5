SELECT *,
       nullif(regexp_extract(built_year, '^ *([0-9]{1,12}) *$', 1), '')::BIGINT AS typed_year,
       nullif(regexp_extract(listing_price, '^ *([0-9]{1,12}) *$', 1), '')::BIGINT AS typed_price,
       property_id IS NOT NULL AS id_present,
       coalesce(typed_year >= 1950, false) AS built_year_ok,
       coalesce(lat BETWEEN 20 AND 46 AND lng BETWEEN 122 AND 154, false) AS position_ok,
       coalesce(typed_price > 0, false) AS price_ok
FROM raw_properties
