-- Silver green: full match of rated trips to payment types.
SELECT COALESCE(t.Payment_type, CAST(p.payment_type AS VARCHAR)) AS Payment_type,
  t.trip_id,
  t.src_file,
  t.VendorId,
  t.lpep_pickup_datetime,
  t.Lpep_dropoff_datetime,
  t.Pickup_longitude,
  t.Pickup_latitude,
  t.Dropoff_longitude,
  t.Dropoff_latitude,
  t.Passenger_count,
  t.Trip_distance,
  t.Fare_amount,
  t.Extra,
  t.Mta_tax,
  t.Tip_amount,
  t.Tolls_amount,
  t.improvement_surcharge,
  t.Total_amount,
  t.Trip_type,
  t.pick_up_of_the_week, t.drop_off_day_of_the_week, t.hour_of_day, t.peak_non_peak, t.month_of_year, t.season,
  t.RateCodeDesc, p.payment_desc AS payment_desc
FROM silver_green_rated t
FULL OUTER JOIN pay_lookup p
  ON TRY_CAST(NULLIF(regexp_extract(t.Payment_type, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) = p.payment_type
