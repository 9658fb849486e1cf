-- uses: bronze_yellow, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, yellow_zone_trips, zone_lookup
SELECT t.pu_zone AS location_id, z.Borough AS borough, z.Zone AS zone, count(*) AS rides
FROM yellow_zone_trips t LEFT JOIN zone_lookup z ON t.pu_zone = z.LocationID GROUP BY 1, 2, 3
