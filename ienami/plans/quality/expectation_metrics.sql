-- uses: checked_contracts, checked_inquiries, checked_properties
SELECT table_name, rule_name, drop_date, count(*) FILTER (passed) AS n_passed,
       count(*) FILTER (NOT passed) AS n_failed, avg((NOT passed)::INT) AS fail_rate
FROM (
    SELECT 'raw_properties' AS table_name, rule_name, NULL::DATE AS drop_date, passed
    FROM checked_properties UNPIVOT (passed FOR rule_name IN (id_present, built_year_ok, position_ok, price_ok))
    UNION ALL
    SELECT 'raw_inquiries', rule_name, drop_date, passed
    FROM checked_inquiries UNPIVOT (passed FOR rule_name IN (id_present, date_ok, stage_ok))
    UNION ALL
    SELECT 'raw_contracts', rule_name, drop_date, passed
    FROM checked_contracts UNPIVOT (passed FOR rule_name IN (id_present, date_ok, price_ok, within_listing))
)
GROUP BY ALL
