-- uses: dropped_rows
SELECT feed, drop_date, count(*) AS n_rows, count(*) - count(id) AS n_null_ids, count(DISTINCT id) AS n_ids,
       sum(coalesce(length(free_text), 0))::BIGINT AS text_chars
FROM dropped_rows
GROUP BY ALL
