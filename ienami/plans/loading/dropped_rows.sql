SELECT 'inquiries' AS feed, drop_date, office_id, inquiry_id AS id, memo AS free_text FROM raw_inquiries
UNION ALL
SELECT 'contracts', drop_date, office_id, contract_id, settled_price FROM raw_contracts
