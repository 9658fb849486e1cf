-- uses: bronze_yellow, bronze_green, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, silver_green_rated, silver_green, trips_all
SELECT feed, CAST(year(pickup_at) AS INTEGER) AS pickup_year, count(*) AS trips, sum(fare_amount) / sum(distance) AS fare_per_mile
FROM trips_all WHERE pickup_at IS NOT NULL AND fare_amount IS NOT NULL AND distance > 0 GROUP BY 1, 2
