-- uses: published_price_gaps
SELECT property_id, (row_number() OVER (ORDER BY abs(gap_ratio - 1) DESC, property_id))::INT AS gap_rank,
       landprice_id, price_per_m2, gap_ratio
FROM published_price_gaps
QUALIFY gap_rank <= 10
