-- uses: bronze_fhv
SELECT * FROM bronze_fhv
