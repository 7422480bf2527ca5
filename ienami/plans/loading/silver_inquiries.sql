-- uses: checked_inquiries
SELECT inquiry_id, customer_id, office_id, property_id, typed_date AS inquiry_date, visit_kind, funnel_stage,
       status, memo, topic_label
FROM checked_inquiries
WHERE id_present AND date_ok AND stage_ok
QUALIFY row_number() OVER (PARTITION BY inquiry_id ORDER BY updated_at DESC, drop_date DESC) = 1
