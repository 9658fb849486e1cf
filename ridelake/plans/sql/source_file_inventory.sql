SELECT 'yellow' AS feed, src_file, count(*) AS rows, count(DISTINCT trip_id) AS records FROM yellow_trips GROUP BY 2
UNION ALL SELECT 'green', src_file, count(*), count(DISTINCT trip_id) FROM green_trips GROUP BY 2
UNION ALL SELECT 'fhv', src_file, count(*), count(DISTINCT trip_id) FROM fhv_trips GROUP BY 2
