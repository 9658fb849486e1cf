-- Cleaned green trips with calendar labels and the rate description (left match).
SELECT c.*, r.rate_desc AS RateCodeDesc
FROM (
  SELECT b.*,
  strftime(lpep_pickup_datetime, '%a') AS pick_up_of_the_week,
  strftime(Lpep_dropoff_datetime, '%a') AS drop_off_day_of_the_week,
  CAST(hour(lpep_pickup_datetime) AS INTEGER) AS hour_of_day,
  CASE WHEN hour(lpep_pickup_datetime) < 19 THEN 'peak' ELSE 'non-peak' END AS peak_non_peak,
  CAST(month(lpep_pickup_datetime) AS INTEGER) AS month_of_year,
  CASE WHEN month(lpep_pickup_datetime) BETWEEN 5 AND 9 THEN 'Summer' ELSE 'Winter' END AS season
  FROM bronze_green b
  WHERE Passenger_count BETWEEN 1 AND 6
    AND Trip_distance BETWEEN 1 AND 1000
    AND Total_amount > 0 AND Total_amount < 1000
    AND Payment_type IS NOT NULL AND Trip_type IS NOT NULL
) c
LEFT JOIN rate_lookup r ON c.RateCodeID = r.rate_key
