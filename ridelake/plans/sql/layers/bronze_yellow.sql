-- Yellow trips typed: lenient ints, decimal doubles, strict timestamps, blanks as NULL.
SELECT
  trip_id,
  src_file,
  TRY_CAST(NULLIF(regexp_extract(vendor_id, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS vendor_id,
  CASE WHEN regexp_matches(pickup_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_CAST(replace(pickup_datetime, 'T', ' ') AS TIMESTAMP) END AS pickup_datetime,
  CASE WHEN regexp_matches(dropoff_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_CAST(replace(dropoff_datetime, 'T', ' ') AS TIMESTAMP) END AS dropoff_datetime,
  TRY_CAST(NULLIF(regexp_extract(passenger_count, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS passenger_count,
  CASE WHEN regexp_matches(trip_distance, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(trip_distance AS DOUBLE) END AS trip_distance,
  CASE WHEN regexp_matches(pickup_longitude, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(pickup_longitude AS DOUBLE) END AS pickup_longitude,
  CASE WHEN regexp_matches(pickup_latitude, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(pickup_latitude AS DOUBLE) END AS pickup_latitude,
  TRY_CAST(NULLIF(regexp_extract(rate_code, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS rate_code,
  TRY_CAST(NULLIF(regexp_extract(store_and_fwd_flag, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS store_and_fwd_flag,
  CASE WHEN regexp_matches(dropoff_longitude, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(dropoff_longitude AS DOUBLE) END AS dropoff_longitude,
  CASE WHEN regexp_matches(dropoff_latitude, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(dropoff_latitude AS DOUBLE) END AS dropoff_latitude,
  NULLIF(payment_type, '') AS payment_type,
  CASE WHEN regexp_matches(fare_amount, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(fare_amount AS DOUBLE) END AS fare_amount,
  CASE WHEN regexp_matches(surcharge, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(surcharge AS DOUBLE) END AS surcharge,
  CASE WHEN regexp_matches(mta_tax, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(mta_tax AS DOUBLE) END AS mta_tax,
  CASE WHEN regexp_matches(tip_amount, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(tip_amount AS DOUBLE) END AS tip_amount,
  CASE WHEN regexp_matches(tolls_amount, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(tolls_amount AS DOUBLE) END AS tolls_amount,
  CASE WHEN regexp_matches(total_amount, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(total_amount AS DOUBLE) END AS total_amount,
  NULLIF(pickup_location_id, '') AS pickup_location_id,
  NULLIF(dropoff_location_id, '') AS dropoff_location_id
FROM yellow_trips
