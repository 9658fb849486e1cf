-- uses: bronze_green
SELECT * FROM bronze_green
