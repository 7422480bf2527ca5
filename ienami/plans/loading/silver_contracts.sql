-- uses: checked_contracts
SELECT contract_id, inquiry_id, customer_id, office_id, property_id, typed_date AS contract_date,
       typed_price AS settled_price, listing_price, discount_amount, commission, payment_method
FROM checked_contracts
WHERE id_present AND date_ok AND price_ok AND within_listing
QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY updated_at DESC, drop_date DESC) = 1
