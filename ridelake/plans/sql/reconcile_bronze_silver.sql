-- uses: bronze_yellow, bronze_green, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, silver_green_rated, silver_green
SELECT b.feed, b.src_file, b.bronze_rows, COALESCE(s.silver_rows, 0) AS silver_rows FROM (
  SELECT 'yellow' AS feed, src_file, count(*) AS bronze_rows FROM bronze_yellow GROUP BY 2
  UNION ALL SELECT 'green', src_file, count(*) FROM bronze_green GROUP BY 2) b
LEFT JOIN (
  SELECT 'yellow' AS feed, src_file, count(*) AS silver_rows FROM silver_yellow WHERE src_file IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'green', src_file, count(*) FROM silver_green WHERE src_file IS NOT NULL GROUP BY 2) s
ON b.feed = s.feed AND b.src_file = s.src_file
