-- uses: bronze_yellow, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow
SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month FROM silver_yellow
