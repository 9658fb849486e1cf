-- uses: bronze_yellow, bronze_green
SELECT 'yellow' AS feed, 1 AS step_no, 'bronze' AS step, count(*) AS rows FROM bronze_yellow
UNION ALL SELECT 'yellow', 2, 'passengers', count(*) FROM bronze_yellow WHERE passenger_count > 1 AND passenger_count < 6
UNION ALL SELECT 'yellow', 3, 'distance', count(*) FROM bronze_yellow WHERE passenger_count > 1 AND passenger_count < 6 AND trip_distance BETWEEN 1 AND 1000
UNION ALL SELECT 'yellow', 4, 'required', count(*) FROM bronze_yellow WHERE passenger_count > 1 AND passenger_count < 6 AND trip_distance BETWEEN 1 AND 1000
  AND vendor_id IS NOT NULL AND rate_code IS NOT NULL AND store_and_fwd_flag IS NOT NULL
UNION ALL SELECT 'green', 1, 'bronze', count(*) FROM bronze_green
UNION ALL SELECT 'green', 2, 'passengers', count(*) FROM bronze_green WHERE Passenger_count BETWEEN 1 AND 6
UNION ALL SELECT 'green', 3, 'distance', count(*) FROM bronze_green WHERE Passenger_count BETWEEN 1 AND 6 AND Trip_distance BETWEEN 1 AND 1000
UNION ALL SELECT 'green', 4, 'amount', count(*) FROM bronze_green WHERE Passenger_count BETWEEN 1 AND 6 AND Trip_distance BETWEEN 1 AND 1000
  AND Total_amount > 0 AND Total_amount < 1000
UNION ALL SELECT 'green', 5, 'required', count(*) FROM bronze_green WHERE Passenger_count BETWEEN 1 AND 6 AND Trip_distance BETWEEN 1 AND 1000
  AND Total_amount > 0 AND Total_amount < 1000 AND Payment_type IS NOT NULL AND Trip_type IS NOT NULL
