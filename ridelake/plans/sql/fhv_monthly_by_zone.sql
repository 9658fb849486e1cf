-- uses: bronze_fhv, zone_lookup
SELECT a.month, a.location_id, z.Borough AS borough, a.rides, a.shared FROM (
  SELECT strftime(pickup_datetime, '%Y-%m') AS month, PUlocationID AS location_id, count(*) AS rides,
    count(*) FILTER (WHERE SR_Flag = 1) AS shared
  FROM bronze_fhv WHERE pickup_datetime IS NOT NULL AND PUlocationID IS NOT NULL GROUP BY 1, 2) a
LEFT JOIN zone_lookup z ON a.location_id = z.LocationID
