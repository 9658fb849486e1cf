-- uses: bronze_yellow, bronze_green, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, silver_green_rated, silver_green, trips_all
SELECT feed, CAST(pickup_at AS DATE) AS pickup_date, hour_of_day, payment_desc, rate_desc, count(*) AS trips,
  sum(passengers) AS passengers, sum(distance) AS distance, sum(fare_amount) AS fare, sum(tip_amount) AS tips,
  sum(tolls_amount) AS tolls, sum(total_amount) AS takings
FROM trips_all GROUP BY ALL
