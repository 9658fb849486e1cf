-- uses: bronze_yellow, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, yellow_zone_trips, zone_lookup
SELECT pu_zone AS pickup_zone, do_zone AS dropoff_zone, count(*) AS rides, avg(trip_distance) AS avg_distance
FROM yellow_zone_trips GROUP BY 1, 2
