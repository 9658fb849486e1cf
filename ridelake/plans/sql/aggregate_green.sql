-- uses: bronze_green, rate_lookup, pay_lookup, silver_green_rated, silver_green
SELECT 'season' AS report, season AS label, count(*) AS rides FROM silver_green GROUP BY season
UNION ALL
SELECT 'known_season', season, count(*) FROM silver_green WHERE season IS NOT NULL GROUP BY season
UNION ALL
SELECT 'year_present', CAST(year(lpep_pickup_datetime) AS VARCHAR), count(*)
FROM silver_green WHERE season IS NOT NULL GROUP BY year(lpep_pickup_datetime)
UNION ALL
SELECT 'year', '2016', count(*) FILTER (WHERE lpep_pickup_datetime >= TIMESTAMP '2016-01-01' AND lpep_pickup_datetime < TIMESTAMP '2017-01-01')
FROM silver_green WHERE season IS NOT NULL
