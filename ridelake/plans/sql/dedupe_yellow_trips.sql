-- uses: bronze_yellow
SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY trip_id) AS rn FROM bronze_yellow) WHERE rn = 1
