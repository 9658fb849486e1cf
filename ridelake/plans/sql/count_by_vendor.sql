-- uses: bronze_yellow, bronze_green
SELECT 'yellow' AS feed, vendor_id, count(*) AS rides FROM bronze_yellow GROUP BY 2
UNION ALL SELECT 'green', VendorId, count(*) FROM bronze_green GROUP BY 2
