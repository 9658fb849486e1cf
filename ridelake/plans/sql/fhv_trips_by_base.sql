-- uses: bronze_fhv
SELECT upper(regexp_replace(dispatching_base_num, '^\s+|\s+$', '', 'g')) AS base, count(*) AS trips, count(DISTINCT trip_id) AS records,
  min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM bronze_fhv GROUP BY 1
