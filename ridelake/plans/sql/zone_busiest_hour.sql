-- uses: bronze_yellow, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, yellow_zone_trips, zone_lookup
SELECT location_id, hour_of_day AS busiest_hour, rides, total FROM (
  SELECT pu_zone AS location_id, hour_of_day, count(*) AS rides,
    row_number() OVER (PARTITION BY pu_zone ORDER BY count(*) DESC, hour_of_day) AS pos,
    sum(count(*)) OVER (PARTITION BY pu_zone) AS total
  FROM yellow_zone_trips WHERE pu_zone IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY 1, 2) a
WHERE pos = 1
