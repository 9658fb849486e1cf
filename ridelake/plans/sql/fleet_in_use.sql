-- uses: bronze_yellow, bronze_green, moving_trips
-- The number under way can only be highest at a start, or at midnight for trips of the day before.
SELECT feed, day, count(*) AS in_use, moment AS first_at
FROM (SELECT DISTINCT feed, CAST(pickup AS DATE) AS day, pickup AS moment FROM moving_trips
      UNION SELECT DISTINCT feed, CAST(dropoff AS DATE), CAST(CAST(dropoff AS DATE) AS TIMESTAMP) FROM moving_trips
      WHERE CAST(dropoff AS DATE) > CAST(pickup AS DATE) AND dropoff > CAST(CAST(dropoff AS DATE) AS TIMESTAMP)) m
JOIN moving_trips t USING (feed)
WHERE t.pickup <= m.moment AND t.dropoff > m.moment
GROUP BY feed, day, moment
QUALIFY row_number() OVER (PARTITION BY feed, day ORDER BY count(*) DESC, moment) = 1
