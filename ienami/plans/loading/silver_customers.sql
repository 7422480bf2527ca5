SELECT * EXCLUDE (updated_at)
FROM raw_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
