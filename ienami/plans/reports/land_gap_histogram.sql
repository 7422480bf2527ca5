-- uses: published_price_gaps
SELECT area_code, least(floor(gap_ratio * 4), 20)::INT AS bin, count(*) AS n_properties,
       count(*) / sum(count(*)) OVER (PARTITION BY area_code) AS share
FROM published_price_gaps
GROUP BY area_code, bin
