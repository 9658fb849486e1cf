SELECT TRY_CAST(NULLIF(regexp_extract(RateCodeID, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS rate_key, RateCodeDesc AS rate_desc FROM rate_codes
