-- uses: bronze_yellow, bronze_green
SELECT 'yellow' AS feed, trip_id, CASE WHEN ((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0) < 0 THEN 'negative' ELSE 'over_day' END AS kind, ((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0) AS minutes
FROM bronze_yellow WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND (((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0) < 0 OR ((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0) > 1440)
UNION ALL
SELECT 'green' AS feed, trip_id, CASE WHEN ((epoch_us(Lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 60000000.0) < 0 THEN 'negative' ELSE 'over_day' END AS kind, ((epoch_us(Lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 60000000.0) AS minutes
FROM bronze_green WHERE lpep_pickup_datetime IS NOT NULL AND Lpep_dropoff_datetime IS NOT NULL AND (((epoch_us(Lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 60000000.0) < 0 OR ((epoch_us(Lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime)) / 60000000.0) > 1440)
