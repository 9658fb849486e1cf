-- uses: bronze_yellow, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, yellow_zone_trips, zone_lookup
SELECT month, CAST(rank AS INTEGER) AS rank, location_id, rides FROM (
  SELECT month, location_id, rides, row_number() OVER (PARTITION BY month ORDER BY rides DESC, location_id) AS rank
  FROM (SELECT strftime(pickup_datetime, '%Y-%m') AS month, pu_zone AS location_id, count(*) AS rides
        FROM yellow_zone_trips WHERE pickup_datetime IS NOT NULL AND pu_zone IS NOT NULL GROUP BY 1, 2) a) r
WHERE rank <= 5
