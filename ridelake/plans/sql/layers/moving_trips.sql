-- Trips of both feeds that end after their start and within a day, each once.
SELECT DISTINCT feed, trip_id, pickup, dropoff, pu_zone, do_zone
FROM (SELECT 'yellow' AS feed, trip_id, pickup_datetime AS pickup, dropoff_datetime AS dropoff,
        TRY_CAST(NULLIF(regexp_extract(pickup_location_id, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS pu_zone,
        TRY_CAST(NULLIF(regexp_extract(dropoff_location_id, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS do_zone
      FROM bronze_yellow
      UNION ALL SELECT 'green', trip_id, lpep_pickup_datetime, Lpep_dropoff_datetime, NULL, NULL FROM bronze_green) t
WHERE dropoff > pickup AND dropoff <= pickup + INTERVAL 24 HOUR
