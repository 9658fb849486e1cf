-- uses: bronze_yellow
SELECT date_trunc('hour', pickup_datetime) AS window_start, count(*) AS rides
FROM bronze_yellow WHERE pickup_datetime IS NOT NULL GROUP BY 1
