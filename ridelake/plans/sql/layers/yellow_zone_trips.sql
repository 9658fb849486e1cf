-- Yellow silver trips with zone ids read as ints.
SELECT *,
  TRY_CAST(NULLIF(regexp_extract(pickup_location_id, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS pu_zone,
  TRY_CAST(NULLIF(regexp_extract(dropoff_location_id, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS do_zone
FROM silver_yellow WHERE trip_id IS NOT NULL
