-- uses: bronze_yellow, bronze_green, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, silver_green_rated, silver_green, trips_all, bronze_fhv
SELECT month, feed, rides, rides / sum(rides) OVER (PARTITION BY month) AS share FROM (
  SELECT feed, strftime(pickup_at, '%Y-%m') AS month, count(*) AS rides
  FROM (SELECT feed, pickup_at FROM trips_all UNION ALL SELECT 'fhv', pickup_datetime FROM bronze_fhv) t
  WHERE pickup_at IS NOT NULL GROUP BY 1, 2) m
