-- uses: bronze_yellow, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow
SELECT strftime(pickup_datetime, '%Y-%m') AS month, count(*) AS rides, avg(total_amount) AS avg_total
FROM silver_yellow WHERE trip_id IS NOT NULL AND rate_code = 2 AND pickup_datetime IS NOT NULL GROUP BY 1
