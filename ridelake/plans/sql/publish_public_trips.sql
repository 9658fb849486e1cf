-- uses: bronze_yellow, rate_lookup, pay_lookup, silver_yellow_rated, silver_yellow, yellow_zone_trips, zone_lookup
, t1 AS (
  SELECT DISTINCT trip_id, pickup_datetime AS pickup, pu_zone, do_zone, p.Borough AS pu, d.Borough AS dr, total_amount AS total
  FROM yellow_zone_trips JOIN zone_lookup p ON pu_zone = p.LocationID JOIN zone_lookup d ON do_zone = d.LocationID
  WHERE pickup_datetime IS NOT NULL AND p.Borough <> 'Unknown' AND d.Borough <> 'Unknown'),
g1 AS (SELECT *, count(*) OVER (PARTITION BY date_trunc('hour', pickup), pu_zone, do_zone) AS n FROM t1),
g2 AS (SELECT * REPLACE (count(*) OVER (PARTITION BY date_trunc('day', pickup), pu, dr) AS n) FROM g1 WHERE n < 10),
g3 AS (SELECT * REPLACE (count(*) OVER (PARTITION BY date_trunc('month', pickup), pu, dr) AS n) FROM g2 WHERE n < 10),
g4 AS (SELECT * REPLACE (count(*) OVER (PARTITION BY date_trunc('year', pickup), pu, dr) AS n) FROM g3 WHERE n < 10),
published AS (
  SELECT 1 AS level, CAST(date_trunc('hour', pickup) AS TIMESTAMP) AS period_start, CAST(pu_zone AS VARCHAR) AS from_place,
    CAST(do_zone AS VARCHAR) AS to_place, total FROM g1 WHERE n >= 10
  UNION ALL SELECT 2, CAST(date_trunc('day', pickup) AS TIMESTAMP), pu, dr, total FROM g2 WHERE n >= 10
  UNION ALL SELECT 3, CAST(date_trunc('month', pickup) AS TIMESTAMP), pu, dr, total FROM g3 WHERE n >= 10
  UNION ALL SELECT 4, CAST(date_trunc('year', pickup) AS TIMESTAMP), pu, dr, total FROM g4 WHERE n >= 10)
SELECT level, period_start, from_place, to_place, count(*) AS trips, avg(total) AS avg_total FROM published GROUP BY ALL
