-- uses: dropped_rows
SELECT feed, drop_date, office_id, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       (dense_rank() OVER (ORDER BY drop_date))::INT AS load_no
FROM dropped_rows
GROUP BY feed, drop_date, office_id
