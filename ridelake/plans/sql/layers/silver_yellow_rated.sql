-- Cleaned yellow trips with calendar labels and the rate lookup (left match).
SELECT c.*, r.rate_key AS rate_code_id, r.rate_desc AS rate_code_desc
FROM (
  SELECT b.*,
  strftime(pickup_datetime, '%a') AS pick_up_of_the_week,
  strftime(dropoff_datetime, '%a') AS drop_off_day_of_the_week,
  CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day,
  CASE WHEN hour(pickup_datetime) < 19 THEN 'peak' ELSE 'non-peak' END AS peak_non_peak,
  CAST(month(pickup_datetime) AS INTEGER) AS month_of_year,
  CASE WHEN month(pickup_datetime) BETWEEN 5 AND 9 THEN 'Summer' ELSE 'Winter' END AS season
  FROM bronze_yellow b
  WHERE passenger_count > 1 AND passenger_count < 6
    AND trip_distance BETWEEN 1 AND 1000
    AND vendor_id IS NOT NULL AND rate_code IS NOT NULL AND store_and_fwd_flag IS NOT NULL
) c
LEFT JOIN rate_lookup r ON c.rate_code = r.rate_key
