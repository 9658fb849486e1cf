-- uses: bronze_yellow, bronze_green, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, silver_green_rated, silver_green, trips_all
SELECT feed, CAST(year(pickup_at) AS INTEGER) AS pickup_year, rate_desc, count(*) AS rides, avg(total_amount) AS avg_total
FROM trips_all GROUP BY 1, 2, 3
