-- uses: bronze_yellow, bronze_green, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, silver_green_rated, silver_green, trips_all
SELECT feed, pickup_weekday, hour_of_day, count(*) AS rides FROM trips_all
WHERE pickup_at IS NOT NULL GROUP BY 1, 2, 3
