-- uses: bronze_yellow, bronze_green, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, silver_green_rated, silver_green, trips_all
SELECT feed, season, passengers, count(*) AS rides,
  count(*) / sum(count(*)) OVER (PARTITION BY feed, season) AS share
FROM trips_all GROUP BY 1, 2, 3
