-- uses: silver_customers
SELECT role, customer_id,
       if(role = 'admin' OR customer_name IS NULL, customer_name, '***') AS customer_name,
       if(role = 'admin', phone,
          regexp_replace(left(phone, length(phone) - length(tail)), '[0-9０-９]', '*', 'g') || tail) AS phone
FROM (
    SELECT *, unnest(['admin', 'analyst', 'viewer']) AS role,
           regexp_extract(phone, '([0-9０-９][^0-9０-９]*){0,4}$') AS tail
    FROM silver_customers
)
