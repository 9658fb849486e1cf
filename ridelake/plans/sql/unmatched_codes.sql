-- uses: bronze_yellow, bronze_green, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, silver_green_rated, silver_green
SELECT 'yellow' AS feed, 'rate' AS kind, CAST(rate_code AS VARCHAR) AS code, count(*) AS rides FROM silver_yellow
WHERE trip_id IS NOT NULL AND rate_code_desc IS NULL GROUP BY 3
UNION ALL SELECT 'yellow', 'payment', payment_type, count(*) FROM silver_yellow WHERE trip_id IS NOT NULL AND n_payment_desc IS NULL GROUP BY 3
UNION ALL SELECT 'yellow', 'unused_payment', payment_type, 0 FROM silver_yellow WHERE trip_id IS NULL GROUP BY 3
UNION ALL SELECT 'green', 'rate', NULL, count(*) FROM silver_green WHERE trip_id IS NOT NULL AND RateCodeDesc IS NULL HAVING count(*) > 0
UNION ALL SELECT 'green', 'payment', Payment_type, count(*) FROM silver_green WHERE trip_id IS NOT NULL AND payment_desc IS NULL GROUP BY 3
UNION ALL SELECT 'green', 'unused_payment', Payment_type, 0 FROM silver_green WHERE trip_id IS NULL GROUP BY 3
