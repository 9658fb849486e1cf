-- uses: bronze_yellow, bronze_green, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, silver_green_rated, silver_green, trips_all
SELECT feed, season, count(*) AS trips,
  count(*) FILTER (WHERE pickup_at IS NOT NULL AND dropoff_at IS NOT NULL) AS timed,
  count(*) FILTER (WHERE ((epoch_us(dropoff_at) - epoch_us(pickup_at)) / 60000000.0) < 0) AS negative,
  avg(((epoch_us(dropoff_at) - epoch_us(pickup_at)) / 60000000.0)) FILTER (WHERE ((epoch_us(dropoff_at) - epoch_us(pickup_at)) / 60000000.0) >= 0) AS avg_minutes,
  max(((epoch_us(dropoff_at) - epoch_us(pickup_at)) / 60000000.0)) FILTER (WHERE ((epoch_us(dropoff_at) - epoch_us(pickup_at)) / 60000000.0) >= 0) AS max_minutes
FROM trips_all GROUP BY 1, 2
