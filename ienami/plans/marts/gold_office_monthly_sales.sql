-- uses: silver_offices, stream_office_monthly_sales
SELECT office_id, sales_month, office_name, n_contracts, total_settled_price, total_commission
FROM stream_office_monthly_sales LEFT JOIN silver_offices USING (office_id)
