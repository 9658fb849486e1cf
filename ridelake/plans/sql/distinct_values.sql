-- uses: bronze_green, rate_lookup, pay_lookup, silver_green_rated, silver_green, bronze_yellow
SELECT DISTINCT 'yellow' AS feed, 'payment_type' AS column_name, payment_type AS value FROM bronze_yellow
UNION SELECT 'green', 'VendorId', CAST(VendorId AS VARCHAR) FROM bronze_green WHERE Passenger_count BETWEEN 1 AND 6 AND Trip_distance BETWEEN 1 AND 1000 AND Total_amount > 0 AND Total_amount < 1000
UNION SELECT 'green', 'Trip_type', CAST(Trip_type AS VARCHAR) FROM bronze_green WHERE Passenger_count BETWEEN 1 AND 6 AND Trip_distance BETWEEN 1 AND 1000 AND Total_amount > 0 AND Total_amount < 1000
UNION SELECT 'green', 'Payment_type', Payment_type FROM bronze_green WHERE Passenger_count BETWEEN 1 AND 6 AND Trip_distance BETWEEN 1 AND 1000 AND Total_amount > 0 AND Total_amount < 1000
UNION SELECT 'green', 'RateCodeID', CAST(RateCodeID AS VARCHAR) FROM bronze_green WHERE Passenger_count BETWEEN 1 AND 6 AND Trip_distance BETWEEN 1 AND 1000 AND Total_amount > 0 AND Total_amount < 1000
UNION SELECT 'green', 'Store_and_fwd_flag', CAST(Store_and_fwd_flag AS VARCHAR) FROM bronze_green WHERE Passenger_count BETWEEN 1 AND 6 AND Trip_distance BETWEEN 1 AND 1000 AND Total_amount > 0 AND Total_amount < 1000
UNION SELECT 'green', 'Ehail_fee', CAST(Ehail_fee AS VARCHAR) FROM bronze_green WHERE Passenger_count BETWEEN 1 AND 6 AND Trip_distance BETWEEN 1 AND 1000 AND Total_amount > 0 AND Total_amount < 1000 AND Payment_type IS NOT NULL AND Trip_type IS NOT NULL
UNION SELECT 'green', 'RateCodeDesc', RateCodeDesc FROM silver_green
