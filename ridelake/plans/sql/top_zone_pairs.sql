-- uses: bronze_yellow, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, yellow_zone_trips, zone_lookup
SELECT CAST(rank AS INTEGER) AS rank, pickup_zone, dropoff_zone, pz.Zone AS pickup_name, dz.Zone AS dropoff_name, rides FROM (
  SELECT pu_zone AS pickup_zone, do_zone AS dropoff_zone, count(*) AS rides,
    row_number() OVER (ORDER BY count(*) DESC, pu_zone, do_zone) AS rank
  FROM yellow_zone_trips WHERE pu_zone IS NOT NULL AND do_zone IS NOT NULL GROUP BY 1, 2) p
LEFT JOIN zone_lookup pz ON p.pickup_zone = pz.LocationID
LEFT JOIN zone_lookup dz ON p.dropoff_zone = dz.LocationID
WHERE rank <= 20
