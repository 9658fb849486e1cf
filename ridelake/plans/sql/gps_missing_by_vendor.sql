-- uses: bronze_yellow
SELECT vendor_id, count(*) AS rides,
  count(*) FILTER (WHERE pickup_longitude IS NULL OR pickup_latitude IS NULL OR pickup_longitude = 0 OR pickup_latitude = 0) AS no_position,
  count(*) FILTER (WHERE pickup_longitude IS NULL OR pickup_latitude IS NULL OR pickup_longitude = 0 OR pickup_latitude = 0) / count(*) AS share
FROM bronze_yellow GROUP BY 1
