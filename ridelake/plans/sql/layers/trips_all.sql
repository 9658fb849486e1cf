-- Silver trip rows of both feeds in the common shape.
SELECT 'yellow' AS feed, trip_id, vendor_id, pickup_datetime AS pickup_at, dropoff_datetime AS dropoff_at,
  passenger_count AS passengers, trip_distance AS distance, fare_amount, tip_amount, tolls_amount, total_amount,
  payment_type, n_payment_desc AS payment_desc, rate_code_desc AS rate_desc, pick_up_of_the_week AS pickup_weekday,
  hour_of_day, peak_non_peak, season
FROM silver_yellow WHERE trip_id IS NOT NULL
UNION ALL
SELECT 'green', trip_id, VendorId, lpep_pickup_datetime, Lpep_dropoff_datetime,
  Passenger_count, Trip_distance, Fare_amount, Tip_amount, Tolls_amount, Total_amount,
  Payment_type, payment_desc, RateCodeDesc, pick_up_of_the_week,
  hour_of_day, peak_non_peak, season
FROM silver_green WHERE trip_id IS NOT NULL
