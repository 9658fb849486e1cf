SELECT DISTINCT LocationID FROM zone_lookup WHERE Borough <> 'Unknown' AND LocationID IS NOT NULL
