-- uses: bronze_yellow, bronze_green, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, silver_green_rated, silver_green, trips_all
SELECT feed, payment_desc, count(*) AS trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped,
  sum(tip_amount) FILTER (WHERE tip_amount IS NOT NULL AND fare_amount > 0)
  / sum(fare_amount) FILTER (WHERE tip_amount IS NOT NULL AND fare_amount > 0) AS tip_rate
FROM trips_all GROUP BY 1, 2
