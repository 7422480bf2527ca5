-- uses: property_sales
SELECT contract_month, property_type, count(*) AS n_contracts, count(*) FILTER (discount_amount > 0) AS n_discounted,
       avg(discount_amount) FILTER (discount_amount > 0) AS avg_discount_when_given,
       (sum(settled_price) FILTER (payment_method = '住宅ローン'))::BIGINT AS loan_settled_price,
       n_discounted / n_contracts AS discounted_share, sum(commission) / sum(settled_price) AS commission_yield,
       count(*) / sum(count(*)) OVER (PARTITION BY contract_month) AS type_share
FROM property_sales
GROUP BY contract_month, property_type
