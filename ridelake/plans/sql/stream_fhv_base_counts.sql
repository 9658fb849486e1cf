SELECT upper(regexp_replace(dispatching_base_num, '^\s+|\s+$', '', 'g')) AS base, count(*) AS trips
FROM fhv_trips GROUP BY 1
