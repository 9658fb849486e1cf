-- uses: bronze_green, rate_lookup, pay_lookup, silver_green_rated, silver_green
SELECT strftime(lpep_pickup_datetime, '%Y-%m') AS month, Trip_type AS trip_type, count(*) AS rides
FROM silver_green WHERE trip_id IS NOT NULL AND lpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
