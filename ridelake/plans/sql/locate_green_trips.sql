-- uses: bronze_yellow, bronze_green, moving_trips, zone_lookup, known_zones, zone_centres
-- Distances along the surface, by the haversine formula.
SELECT trip_id,
  (SELECT arg_min(id, (asin(sqrt(pow(sin(radians(lat - Pickup_latitude) / 2), 2)
     + cos(radians(lat)) * cos(radians(Pickup_latitude)) * pow(sin(radians(lon - Pickup_longitude) / 2), 2))), id)) FROM zone_centres
   WHERE Pickup_longitude <> 0 AND Pickup_latitude <> 0 AND abs(Pickup_longitude) <= 180 AND abs(Pickup_latitude) <= 90) AS pickup_zone,
  (SELECT arg_min(id, (asin(sqrt(pow(sin(radians(lat - Dropoff_latitude) / 2), 2)
     + cos(radians(lat)) * cos(radians(Dropoff_latitude)) * pow(sin(radians(lon - Dropoff_longitude) / 2), 2))), id)) FROM zone_centres
   WHERE Dropoff_longitude <> 0 AND Dropoff_latitude <> 0 AND abs(Dropoff_longitude) <= 180 AND abs(Dropoff_latitude) <= 90) AS dropoff_zone
FROM bronze_green
