-- Yellow records with both times and both positions, each once.
SELECT DISTINCT trip_id, pickup_datetime, dropoff_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude
FROM bronze_yellow
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND pickup_longitude <> 0 AND pickup_latitude <> 0 AND abs(pickup_longitude) <= 180 AND abs(pickup_latitude) <= 90
  AND dropoff_longitude <> 0 AND dropoff_latitude <> 0 AND abs(dropoff_longitude) <= 180 AND abs(dropoff_latitude) <= 90
