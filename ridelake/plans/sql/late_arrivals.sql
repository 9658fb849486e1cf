-- uses: bronze_yellow, bronze_green, bronze_fhv
SELECT 'yellow' AS feed, NULLIF(regexp_extract(src_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1), '') AS file_month,
  CAST((year(CAST(NULLIF(regexp_extract(src_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1), '') || '-01' AS DATE)) * 12 + month(CAST(NULLIF(regexp_extract(src_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1), '') || '-01' AS DATE))) - (year(pickup_datetime) * 12 + month(pickup_datetime)) AS INTEGER) AS lag_months,
  count(*) AS rows
FROM bronze_yellow WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3 HAVING lag_months <> 0
UNION ALL
SELECT 'green' AS feed, NULLIF(regexp_extract(src_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1), '') AS file_month,
  CAST((year(CAST(NULLIF(regexp_extract(src_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1), '') || '-01' AS DATE)) * 12 + month(CAST(NULLIF(regexp_extract(src_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1), '') || '-01' AS DATE))) - (year(lpep_pickup_datetime) * 12 + month(lpep_pickup_datetime)) AS INTEGER) AS lag_months,
  count(*) AS rows
FROM bronze_green WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 1, 2, 3 HAVING lag_months <> 0
UNION ALL
SELECT 'fhv' AS feed, NULLIF(regexp_extract(src_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1), '') AS file_month,
  CAST((year(CAST(NULLIF(regexp_extract(src_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1), '') || '-01' AS DATE)) * 12 + month(CAST(NULLIF(regexp_extract(src_file, '_tripdata_([0-9]{4}-[0-9]{2})', 1), '') || '-01' AS DATE))) - (year(pickup_datetime) * 12 + month(pickup_datetime)) AS INTEGER) AS lag_months,
  count(*) AS rows
FROM bronze_fhv WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3 HAVING lag_months <> 0
