-- uses: property_hazards, silver_offices, silver_properties
SELECT office_id, (row_number() OVER (ORDER BY avg(days) DESC, office_id))::INT AS slowness_rank, office_name,
       count(*) AS n_properties, avg(days) AS avg_days_on_market, max(days)::INT AS max_days_on_market
FROM (SELECT *, DATE '2026-01-05' - listed_at AS days FROM silver_properties)
JOIN property_hazards USING (property_id)
LEFT JOIN silver_offices USING (office_id)
WHERE hazard_type = 'レッドゾーン' AND office_id IS NOT NULL AND days IS NOT NULL
GROUP BY office_id, office_name
QUALIFY slowness_rank <= 5
