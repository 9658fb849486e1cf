-- uses: bronze_yellow, bronze_green, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, silver_green_rated, silver_green, trips_all
SELECT feed, pickup_weekday, count(*) AS rides, count(*) FILTER (WHERE peak_non_peak = 'peak') AS peak,
  count(*) FILTER (WHERE peak_non_peak = 'peak') / count(*) AS peak_share
FROM trips_all WHERE pickup_weekday IS NOT NULL GROUP BY 1, 2
