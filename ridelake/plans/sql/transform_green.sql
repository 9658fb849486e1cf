-- uses: bronze_green, rate_lookup, pay_lookup, silver_green_rated, silver_green
SELECT * FROM silver_green
