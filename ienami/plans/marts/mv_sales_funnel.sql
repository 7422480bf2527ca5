-- uses: silver_inquiries
WITH stages AS (
    SELECT date_trunc('month', inquiry_date)::DATE AS report_month, office_id, funnel_stage, count(*) AS n_inquiries,
           MAP {'反響': '内見', '内見': '申込', '申込': '成約'}[funnel_stage] AS next_stage
    FROM silver_inquiries
    GROUP BY ALL
)
SELECT here.*, if(here.next_stage IS NULL, NULL, coalesce(ahead.n_inquiries, 0)) AS n_next,
       n_next / if(here.funnel_stage = '反響',
                   sum(here.n_inquiries) OVER (PARTITION BY here.report_month, here.office_id),
                   here.n_inquiries) AS conversion_rate
FROM stages here
LEFT JOIN stages ahead ON ahead.report_month = here.report_month AND ahead.funnel_stage = here.next_stage
                      AND ahead.office_id IS NOT DISTINCT FROM here.office_id
