-- uses: bronze_yellow, bronze_green, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, silver_green_rated, silver_green, trips_all
SELECT feed, hour_of_day, count(*) AS trips, sum(distance) / sum(((epoch_us(dropoff_at) - epoch_us(pickup_at)) / 60000000.0) / 60.0) AS mph
FROM trips_all WHERE ((epoch_us(dropoff_at) - epoch_us(pickup_at)) / 60000000.0) > 0 AND ((epoch_us(dropoff_at) - epoch_us(pickup_at)) / 60000000.0) <= 360 AND distance IS NOT NULL GROUP BY 1, 2
