SELECT drop_date, n_rows, n_violations,
       CASE WHEN drop_date = first_bad THEN 'failed' WHEN drop_date > first_bad THEN 'blocked'
            ELSE 'published' END AS outcome,
       if(outcome = 'published', n_rows, 0) AS n_published
FROM (
    SELECT drop_date, count(*) AS n_rows, count(*) - count(contract_id) AS n_violations,
           (SELECT min(drop_date) FROM raw_contracts WHERE contract_id IS NULL) AS first_bad
    FROM raw_contracts
    GROUP BY drop_date
)
