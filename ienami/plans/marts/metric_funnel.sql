-- uses: silver_inquiries, silver_properties
SELECT CASE grouping(visit_kind, office_id, inquiry_month)
           WHEN 0 THEN 'all' WHEN 4 THEN 'office_month' WHEN 6 THEN 'month' ELSE 'total' END AS grain,
       office_id, inquiry_month, visit_kind, property_type, count(*) AS n_total,
       count(*) FILTER (funnel_stage = '反響') AS n_kakyou, count(*) FILTER (funnel_stage = '内見') AS n_naiken,
       count(*) FILTER (funnel_stage = '申込') AS n_moushikomi, count(*) FILTER (funnel_stage = '成約') AS n_seiyaku,
       count(*) FILTER (funnel_stage = '失注') AS n_shitsuchu,
       n_naiken / nullif(n_total, 0) AS rate_kakyou_to_naiken,
       n_moushikomi / nullif(n_naiken, 0) AS rate_naiken_to_moushikomi,
       n_seiyaku / nullif(n_moushikomi, 0) AS rate_moushikomi_to_seiyaku
FROM (
    SELECT i.*, date_trunc('month', inquiry_date)::DATE AS inquiry_month, property_type
    FROM silver_inquiries i LEFT JOIN silver_properties USING (property_id)
)
GROUP BY GROUPING SETS ((office_id, inquiry_month, visit_kind, property_type),
                        (office_id, inquiry_month), (inquiry_month), ())
