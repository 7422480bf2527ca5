-- uses: silver_customers
SELECT *, if(age < 60, (greatest(age, 20) // 10 * 10) || '代', '60代以上') AS age_band FROM silver_customers
