-- uses: bronze_yellow, bronze_green
SELECT 'yellow' AS feed, 'total_amount' AS column_name, count(total_amount) AS n, min(CAST(total_amount AS DOUBLE)) AS min,
  quantile_disc(CAST(total_amount AS DOUBLE), 0.25) AS p25, quantile_disc(CAST(total_amount AS DOUBLE), 0.75) AS p75, max(CAST(total_amount AS DOUBLE)) AS max
FROM bronze_yellow
UNION ALL
SELECT 'yellow' AS feed, 'trip_distance' AS column_name, count(trip_distance) AS n, min(CAST(trip_distance AS DOUBLE)) AS min,
  quantile_disc(CAST(trip_distance AS DOUBLE), 0.25) AS p25, quantile_disc(CAST(trip_distance AS DOUBLE), 0.75) AS p75, max(CAST(trip_distance AS DOUBLE)) AS max
FROM bronze_yellow
UNION ALL
SELECT 'yellow' AS feed, 'passenger_count' AS column_name, count(passenger_count) AS n, min(CAST(passenger_count AS DOUBLE)) AS min,
  quantile_disc(CAST(passenger_count AS DOUBLE), 0.25) AS p25, quantile_disc(CAST(passenger_count AS DOUBLE), 0.75) AS p75, max(CAST(passenger_count AS DOUBLE)) AS max
FROM bronze_yellow
UNION ALL
SELECT 'green' AS feed, 'total_amount' AS column_name, count(Total_amount) AS n, min(CAST(Total_amount AS DOUBLE)) AS min,
  quantile_disc(CAST(Total_amount AS DOUBLE), 0.25) AS p25, quantile_disc(CAST(Total_amount AS DOUBLE), 0.75) AS p75, max(CAST(Total_amount AS DOUBLE)) AS max
FROM bronze_green
UNION ALL
SELECT 'green' AS feed, 'trip_distance' AS column_name, count(Trip_distance) AS n, min(CAST(Trip_distance AS DOUBLE)) AS min,
  quantile_disc(CAST(Trip_distance AS DOUBLE), 0.25) AS p25, quantile_disc(CAST(Trip_distance AS DOUBLE), 0.75) AS p75, max(CAST(Trip_distance AS DOUBLE)) AS max
FROM bronze_green
UNION ALL
SELECT 'green' AS feed, 'passenger_count' AS column_name, count(Passenger_count) AS n, min(CAST(Passenger_count AS DOUBLE)) AS min,
  quantile_disc(CAST(Passenger_count AS DOUBLE), 0.25) AS p25, quantile_disc(CAST(Passenger_count AS DOUBLE), 0.75) AS p75, max(CAST(Passenger_count AS DOUBLE)) AS max
FROM bronze_green
