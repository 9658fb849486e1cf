-- Silver yellow: full match of rated trips to payment types.
SELECT COALESCE(t.payment_type, CAST(p.payment_type AS VARCHAR)) AS payment_type,
  t.trip_id,
  t.src_file,
  t.vendor_id,
  t.pickup_datetime,
  t.dropoff_datetime,
  t.passenger_count,
  t.trip_distance,
  t.pickup_longitude,
  t.pickup_latitude,
  t.rate_code,
  t.store_and_fwd_flag,
  t.dropoff_longitude,
  t.dropoff_latitude,
  t.fare_amount,
  t.surcharge,
  t.mta_tax,
  t.tip_amount,
  t.tolls_amount,
  t.total_amount,
  t.pickup_location_id,
  t.dropoff_location_id,
  t.pick_up_of_the_week, t.drop_off_day_of_the_week, t.hour_of_day, t.peak_non_peak, t.month_of_year, t.season,
  t.rate_code_id, t.rate_code_desc, p.payment_desc AS n_payment_desc
FROM silver_yellow_rated t
FULL OUTER JOIN pay_lookup p
  ON TRY_CAST(NULLIF(regexp_extract(t.payment_type, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) = p.payment_type
