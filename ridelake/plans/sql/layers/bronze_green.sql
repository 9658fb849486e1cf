-- Green trips typed; names spelled as stored.
SELECT
  trip_id,
  src_file,
  CAST(VendorID AS INTEGER) AS VendorId,
  CAST(lpep_pickup_datetime AS TIMESTAMP) AS lpep_pickup_datetime,
  CAST(Lpep_dropoff_datetime AS TIMESTAMP) AS Lpep_dropoff_datetime,
  TRY_CAST(NULLIF(regexp_extract(Store_and_fwd_flag, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS Store_and_fwd_flag,
  CAST(RateCodeID AS INTEGER) AS RateCodeID,
  Pickup_longitude,
  Pickup_latitude,
  Dropoff_longitude,
  Dropoff_latitude,
  CAST(Passenger_count AS INTEGER) AS Passenger_count,
  Trip_distance,
  Fare_amount,
  Extra,
  MTA_tax AS Mta_tax,
  Tip_amount,
  Tolls_amount,
  CASE WHEN regexp_matches(Ehail_fee, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN TRY_CAST(Ehail_fee AS DOUBLE) END AS Ehail_fee,
  improvement_surcharge,
  Total_amount,
  CAST(CAST(Payment_type AS INTEGER) AS VARCHAR) AS Payment_type,
  CAST(Trip_type AS INTEGER) AS Trip_type
FROM green_trips
