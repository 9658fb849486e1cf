SELECT 'yellow' AS feed, 'vendor_id' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE vendor_id IS NULL OR vendor_id = '') AS missing,
  count(*) FILTER (WHERE vendor_id <> '' AND TRY_CAST(NULLIF(regexp_extract(vendor_id, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) IS NULL) AS unparsable
FROM yellow_trips
UNION ALL
SELECT 'yellow' AS feed, 'pickup_datetime' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE pickup_datetime IS NULL OR pickup_datetime = '') AS missing,
  count(*) FILTER (WHERE pickup_datetime <> '' AND CASE WHEN regexp_matches(pickup_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_CAST(replace(pickup_datetime, 'T', ' ') AS TIMESTAMP) END IS NULL) AS unparsable
FROM yellow_trips
UNION ALL
SELECT 'yellow' AS feed, 'dropoff_datetime' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE dropoff_datetime IS NULL OR dropoff_datetime = '') AS missing,
  count(*) FILTER (WHERE dropoff_datetime <> '' AND CASE WHEN regexp_matches(dropoff_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_CAST(replace(dropoff_datetime, 'T', ' ') AS TIMESTAMP) END IS NULL) AS unparsable
FROM yellow_trips
UNION ALL
SELECT 'yellow' AS feed, 'passenger_count' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE passenger_count IS NULL OR passenger_count = '') AS missing,
  count(*) FILTER (WHERE passenger_count <> '' AND TRY_CAST(NULLIF(regexp_extract(passenger_count, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) IS NULL) AS unparsable
FROM yellow_trips
UNION ALL
SELECT 'yellow' AS feed, 'trip_distance' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE trip_distance IS NULL OR trip_distance = '') AS missing,
  count(*) FILTER (WHERE trip_distance <> '' AND CASE WHEN regexp_matches(trip_distance, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(trip_distance AS DOUBLE) END IS NULL) AS unparsable
FROM yellow_trips
UNION ALL
SELECT 'yellow' AS feed, 'pickup_longitude' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE pickup_longitude IS NULL OR pickup_longitude = '') AS missing,
  count(*) FILTER (WHERE pickup_longitude <> '' AND CASE WHEN regexp_matches(pickup_longitude, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(pickup_longitude AS DOUBLE) END IS NULL) AS unparsable
FROM yellow_trips
UNION ALL
SELECT 'yellow' AS feed, 'pickup_latitude' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE pickup_latitude IS NULL OR pickup_latitude = '') AS missing,
  count(*) FILTER (WHERE pickup_latitude <> '' AND CASE WHEN regexp_matches(pickup_latitude, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(pickup_latitude AS DOUBLE) END IS NULL) AS unparsable
FROM yellow_trips
UNION ALL
SELECT 'yellow' AS feed, 'rate_code' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE rate_code IS NULL OR rate_code = '') AS missing,
  count(*) FILTER (WHERE rate_code <> '' AND TRY_CAST(NULLIF(regexp_extract(rate_code, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) IS NULL) AS unparsable
FROM yellow_trips
UNION ALL
SELECT 'yellow' AS feed, 'store_and_fwd_flag' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE store_and_fwd_flag IS NULL OR store_and_fwd_flag = '') AS missing,
  count(*) FILTER (WHERE store_and_fwd_flag <> '' AND TRY_CAST(NULLIF(regexp_extract(store_and_fwd_flag, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) IS NULL) AS unparsable
FROM yellow_trips
UNION ALL
SELECT 'yellow' AS feed, 'dropoff_longitude' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE dropoff_longitude IS NULL OR dropoff_longitude = '') AS missing,
  count(*) FILTER (WHERE dropoff_longitude <> '' AND CASE WHEN regexp_matches(dropoff_longitude, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(dropoff_longitude AS DOUBLE) END IS NULL) AS unparsable
FROM yellow_trips
UNION ALL
SELECT 'yellow' AS feed, 'dropoff_latitude' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE dropoff_latitude IS NULL OR dropoff_latitude = '') AS missing,
  count(*) FILTER (WHERE dropoff_latitude <> '' AND CASE WHEN regexp_matches(dropoff_latitude, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(dropoff_latitude AS DOUBLE) END IS NULL) AS unparsable
FROM yellow_trips
UNION ALL
SELECT 'yellow' AS feed, 'fare_amount' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE fare_amount IS NULL OR fare_amount = '') AS missing,
  count(*) FILTER (WHERE fare_amount <> '' AND CASE WHEN regexp_matches(fare_amount, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(fare_amount AS DOUBLE) END IS NULL) AS unparsable
FROM yellow_trips
UNION ALL
SELECT 'yellow' AS feed, 'surcharge' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE surcharge IS NULL OR surcharge = '') AS missing,
  count(*) FILTER (WHERE surcharge <> '' AND CASE WHEN regexp_matches(surcharge, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(surcharge AS DOUBLE) END IS NULL) AS unparsable
FROM yellow_trips
UNION ALL
SELECT 'yellow' AS feed, 'mta_tax' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE mta_tax IS NULL OR mta_tax = '') AS missing,
  count(*) FILTER (WHERE mta_tax <> '' AND CASE WHEN regexp_matches(mta_tax, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(mta_tax AS DOUBLE) END IS NULL) AS unparsable
FROM yellow_trips
UNION ALL
SELECT 'yellow' AS feed, 'tip_amount' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE tip_amount IS NULL OR tip_amount = '') AS missing,
  count(*) FILTER (WHERE tip_amount <> '' AND CASE WHEN regexp_matches(tip_amount, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(tip_amount AS DOUBLE) END IS NULL) AS unparsable
FROM yellow_trips
UNION ALL
SELECT 'yellow' AS feed, 'tolls_amount' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE tolls_amount IS NULL OR tolls_amount = '') AS missing,
  count(*) FILTER (WHERE tolls_amount <> '' AND CASE WHEN regexp_matches(tolls_amount, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(tolls_amount AS DOUBLE) END IS NULL) AS unparsable
FROM yellow_trips
UNION ALL
SELECT 'yellow' AS feed, 'total_amount' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE total_amount IS NULL OR total_amount = '') AS missing,
  count(*) FILTER (WHERE total_amount <> '' AND CASE WHEN regexp_matches(total_amount, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(total_amount AS DOUBLE) END IS NULL) AS unparsable
FROM yellow_trips
UNION ALL
SELECT 'fhv' AS feed, 'pickup_datetime' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE pickup_datetime IS NULL OR pickup_datetime = '') AS missing,
  count(*) FILTER (WHERE pickup_datetime <> '' AND CASE WHEN regexp_matches(pickup_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_CAST(replace(pickup_datetime, 'T', ' ') AS TIMESTAMP) END IS NULL) AS unparsable
FROM fhv_trips
UNION ALL
SELECT 'fhv' AS feed, 'dropOff_datetime' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE dropOff_datetime IS NULL OR dropOff_datetime = '') AS missing,
  count(*) FILTER (WHERE dropOff_datetime <> '' AND CASE WHEN regexp_matches(dropOff_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_CAST(replace(dropOff_datetime, 'T', ' ') AS TIMESTAMP) END IS NULL) AS unparsable
FROM fhv_trips
UNION ALL
SELECT 'fhv' AS feed, 'PUlocationID' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE PUlocationID IS NULL OR PUlocationID = '') AS missing,
  count(*) FILTER (WHERE PUlocationID <> '' AND TRY_CAST(NULLIF(regexp_extract(PUlocationID, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) IS NULL) AS unparsable
FROM fhv_trips
UNION ALL
SELECT 'fhv' AS feed, 'DOlocationID' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE DOlocationID IS NULL OR DOlocationID = '') AS missing,
  count(*) FILTER (WHERE DOlocationID <> '' AND TRY_CAST(NULLIF(regexp_extract(DOlocationID, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) IS NULL) AS unparsable
FROM fhv_trips
UNION ALL
SELECT 'fhv' AS feed, 'SR_Flag' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE SR_Flag IS NULL OR SR_Flag = '') AS missing,
  count(*) FILTER (WHERE SR_Flag <> '' AND TRY_CAST(NULLIF(regexp_extract(SR_Flag, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) IS NULL) AS unparsable
FROM fhv_trips
