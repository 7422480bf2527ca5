-- uses: silver_inquiries
SELECT inquiry_date, visit_kind, funnel_stage, count(*) AS n_inquiries,
       count(*) FILTER (status = 'オープン') AS n_open
FROM silver_inquiries
GROUP BY ALL
