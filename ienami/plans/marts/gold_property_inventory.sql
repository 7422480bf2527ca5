-- uses: silver_properties
SELECT property_type, status, count(*) AS n_properties, sum(listing_price)::BIGINT AS total_listing_price,
       avg(listing_price) AS avg_listing_price, avg(assessment_price) AS avg_assessment_price
FROM silver_properties
WHERE property_type IS NOT NULL AND status IS NOT NULL
GROUP BY ALL
