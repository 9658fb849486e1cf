-- For-hire dispatches typed.
SELECT
  trip_id,
  src_file,
  NULLIF(dispatching_base_num, '') AS dispatching_base_num,
  CASE WHEN regexp_matches(pickup_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_CAST(replace(pickup_datetime, 'T', ' ') AS TIMESTAMP) END AS pickup_datetime,
  CASE WHEN regexp_matches(dropOff_datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_CAST(replace(dropOff_datetime, 'T', ' ') AS TIMESTAMP) END AS dropOff_datetime,
  TRY_CAST(NULLIF(regexp_extract(PUlocationID, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS PUlocationID,
  TRY_CAST(NULLIF(regexp_extract(DOlocationID, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS DOlocationID,
  TRY_CAST(NULLIF(regexp_extract(SR_Flag, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS SR_Flag,
  NULLIF(Affiliated_base_number, '') AS Affiliated_base_number
FROM fhv_trips
