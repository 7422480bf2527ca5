-- uses: mv_dashboard_kpi, mv_hazard_discount, mv_price_heatmap, mv_sales_funnel
SELECT view_name, report_month, count(*) AS n_rows, sum(n)::BIGINT AS n_facts, max(n) AS max_facts
FROM (
    SELECT 'mv_dashboard_kpi' AS view_name, report_month, n_contracts AS n FROM mv_dashboard_kpi
    UNION ALL SELECT 'mv_price_heatmap', report_month, n_contracts FROM mv_price_heatmap
    UNION ALL SELECT 'mv_hazard_discount', report_month, n_contracts FROM mv_hazard_discount
    UNION ALL SELECT 'mv_sales_funnel', report_month, n_inquiries FROM mv_sales_funnel
)
GROUP BY ALL
