-- uses: bronze_yellow, bronze_green, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, silver_green_rated, silver_green, trips_all
SELECT feed, pickup_date, CAST(takings AS DOUBLE) AS takings,
  CAST(rank() OVER (PARTITION BY feed, strftime(pickup_date, '%Y-%m') ORDER BY takings DESC) AS INTEGER) AS rank_in_month
FROM (SELECT feed, CAST(pickup_at AS DATE) AS pickup_date, COALESCE(sum(CAST(total_amount AS DECIMAL(28, 8))), 0) AS takings
      FROM trips_all WHERE pickup_at IS NOT NULL GROUP BY 1, 2) d
