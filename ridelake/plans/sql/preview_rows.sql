-- uses: bronze_yellow, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow
SELECT * FROM silver_yellow ORDER BY trip_id NULLS LAST, payment_type NULLS LAST LIMIT 20
