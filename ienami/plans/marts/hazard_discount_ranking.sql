-- uses: metric_sales_summary
SELECT hazard_type, n_contracts, avg_discount_rate FROM metric_sales_summary WHERE grain = 'hazard'
