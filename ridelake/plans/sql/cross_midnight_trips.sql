-- uses: bronze_yellow, bronze_green, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, silver_green_rated, silver_green, trips_all
SELECT feed, trip_id, pickup_at, dropoff_at, CAST(date_diff('day', CAST(pickup_at AS DATE), CAST(dropoff_at AS DATE)) AS INTEGER) AS days
FROM trips_all WHERE pickup_at IS NOT NULL AND dropoff_at IS NOT NULL AND CAST(dropoff_at AS DATE) > CAST(pickup_at AS DATE)
