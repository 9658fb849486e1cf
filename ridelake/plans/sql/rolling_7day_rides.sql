-- uses: bronze_yellow, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow
SELECT d.pickup_date, d.rides,
  CAST((SELECT sum(e.rides) FROM (
     SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS rides
     FROM silver_yellow WHERE trip_id IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY 1) e
   WHERE e.pickup_date BETWEEN d.pickup_date - 6 AND d.pickup_date) AS BIGINT) AS rides_7d
FROM (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS rides
      FROM silver_yellow WHERE trip_id IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY 1) d
