SELECT *,
       try_cast(regexp_extract(inquiry_date, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}) *$', 1) AS DATE) AS typed_date,
       inquiry_id IS NOT NULL AS id_present,
       coalesce(typed_date >= DATE '0001-01-01', false) AS date_ok,
       coalesce(funnel_stage IN ('反響', '内見', '申込', '成約', '失注'), false) AS stage_ok
FROM raw_inquiries
