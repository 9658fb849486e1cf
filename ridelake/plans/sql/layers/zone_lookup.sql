SELECT TRY_CAST(NULLIF(regexp_extract(LocationID, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS LocationID, Borough, Zone, service_zone FROM taxi_zones
