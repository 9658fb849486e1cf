-- uses: bronze_yellow, bronze_green, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, silver_green_rated, silver_green, trips_all
SELECT feed, CAST(rank AS INTEGER) AS rank, trip_id, distance, pickup_at, total_amount FROM (
  SELECT *, row_number() OVER (PARTITION BY feed ORDER BY distance DESC, trip_id) AS rank
  FROM trips_all WHERE distance IS NOT NULL) r WHERE rank <= 100
