-- uses: bronze_yellow, bronze_green, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, silver_green_rated, silver_green, trips_all
SELECT feed, strftime(pickup_at, '%Y-%m') AS month, count(*) AS trips, sum(fare_amount) AS fare, sum(tip_amount) AS tips,
  sum(total_amount) AS takings
FROM trips_all WHERE pickup_at IS NOT NULL GROUP BY 1, 2
