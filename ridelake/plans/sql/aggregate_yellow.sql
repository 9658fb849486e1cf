-- uses: bronze_yellow, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow
SELECT 'season' AS report, season AS label, count(*) AS rides FROM silver_yellow GROUP BY season
UNION ALL
SELECT 'weekday', pick_up_of_the_week, count(*) FROM silver_yellow GROUP BY pick_up_of_the_week
UNION ALL
SELECT 'year', '2018', count(*) FILTER (WHERE pickup_datetime >= TIMESTAMP '2018-01-01' AND pickup_datetime < TIMESTAMP '2019-01-01')
FROM silver_yellow
