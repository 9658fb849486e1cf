-- uses: bronze_fhv
SELECT month, CAST(rank AS INTEGER) AS rank, base, trips FROM (
  SELECT month, base, trips, row_number() OVER (PARTITION BY month ORDER BY trips DESC, base) AS rank
  FROM (SELECT strftime(pickup_datetime, '%Y-%m') AS month, upper(regexp_replace(dispatching_base_num, '^\s+|\s+$', '', 'g')) AS base, count(*) AS trips FROM bronze_fhv
        WHERE upper(regexp_replace(dispatching_base_num, '^\s+|\s+$', '', 'g')) IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY 1, 2) a) r
WHERE rank <= 10
