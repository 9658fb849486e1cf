-- uses: bronze_yellow, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, yellow_zone_trips, zone_lookup
SELECT CAST(t.pickup_datetime AS DATE) AS pickup_date, z.Borough AS borough, count(*) AS rides
FROM yellow_zone_trips t LEFT JOIN zone_lookup z ON t.pu_zone = z.LocationID
WHERE t.pickup_datetime IS NOT NULL GROUP BY 1, 2
