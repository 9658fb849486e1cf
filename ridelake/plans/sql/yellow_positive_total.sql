-- uses: bronze_yellow
SELECT * FROM bronze_yellow WHERE passenger_count > 1 AND passenger_count < 6 AND trip_distance BETWEEN 1 AND 1000 AND vendor_id IS NOT NULL AND rate_code IS NOT NULL AND store_and_fwd_flag IS NOT NULL AND total_amount IS NOT NULL AND total_amount > 0
