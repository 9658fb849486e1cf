-- uses: bronze_yellow
SELECT trip_id, src_file,
  CASE WHEN NOT COALESCE(passenger_count > 1 AND passenger_count < 6, false) THEN 'passengers'
       WHEN NOT COALESCE(trip_distance BETWEEN 1 AND 1000, false) THEN 'distance'
       ELSE 'required' END AS reason
FROM bronze_yellow WHERE NOT COALESCE(passenger_count > 1 AND passenger_count < 6 AND trip_distance BETWEEN 1 AND 1000 AND vendor_id IS NOT NULL AND rate_code IS NOT NULL AND store_and_fwd_flag IS NOT NULL, false)
