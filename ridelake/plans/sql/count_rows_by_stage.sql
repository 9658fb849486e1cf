-- uses: bronze_yellow, bronze_green, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, silver_green_rated, silver_green
SELECT 'yellow' AS feed, 'raw' AS stage, (SELECT count(*) FROM bronze_yellow) AS rows
UNION ALL SELECT 'yellow', 'cleaned', (SELECT count(*) FROM bronze_yellow WHERE passenger_count > 1 AND passenger_count < 6 AND trip_distance BETWEEN 1 AND 1000 AND vendor_id IS NOT NULL AND rate_code IS NOT NULL AND store_and_fwd_flag IS NOT NULL)
UNION ALL SELECT 'yellow', 'rate_joined', (SELECT count(*) FROM silver_yellow_rated)
UNION ALL SELECT 'yellow', 'silver', (SELECT count(*) FROM silver_yellow)
UNION ALL SELECT 'green', 'raw', (SELECT count(*) FROM bronze_green)
UNION ALL SELECT 'green', 'cleaned', (SELECT count(*) FROM bronze_green WHERE Passenger_count BETWEEN 1 AND 6 AND Trip_distance BETWEEN 1 AND 1000 AND Total_amount > 0 AND Total_amount < 1000 AND Payment_type IS NOT NULL AND Trip_type IS NOT NULL)
UNION ALL SELECT 'green', 'rate_joined', (SELECT count(*) FROM silver_green_rated)
UNION ALL SELECT 'green', 'silver', (SELECT count(*) FROM silver_green)
