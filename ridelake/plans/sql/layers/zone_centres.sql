-- Mean position of the pickups recorded in each known zone, each trip counted once.
SELECT id, avg(lon) AS lon, avg(lat) AS lat
FROM (SELECT DISTINCT trip_id, pickup_longitude AS lon, pickup_latitude AS lat,
        TRY_CAST(NULLIF(regexp_extract(pickup_location_id, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS id
      FROM bronze_yellow) p
WHERE lon <> 0 AND lat <> 0 AND abs(lon) <= 180 AND abs(lat) <= 90 AND id IN (SELECT LocationID FROM known_zones)
GROUP BY id
