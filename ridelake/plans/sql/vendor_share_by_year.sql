-- uses: bronze_yellow, bronze_green, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, silver_green_rated, silver_green, trips_all
SELECT feed, pickup_year, vendor_id, rides, rides / sum(rides) OVER (PARTITION BY feed, pickup_year) AS share FROM (
  SELECT feed, CAST(year(pickup_at) AS INTEGER) AS pickup_year, vendor_id, count(*) AS rides
  FROM trips_all GROUP BY 1, 2, 3) a
