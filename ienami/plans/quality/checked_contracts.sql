SELECT *,
       try_cast(regexp_extract(contract_date, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}) *$', 1) AS DATE) AS typed_date,
       nullif(regexp_extract(settled_price, '^ *([0-9]{1,12}) *$', 1), '')::BIGINT AS typed_price,
       contract_id IS NOT NULL AS id_present,
       coalesce(typed_date >= DATE '0001-01-01', false) AS date_ok,
       coalesce(typed_price > 0, false) AS price_ok,
       coalesce(typed_price BETWEEN 1 AND listing_price, false) AS within_listing
FROM raw_contracts
