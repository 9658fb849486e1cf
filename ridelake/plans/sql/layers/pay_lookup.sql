SELECT TRY_CAST(NULLIF(regexp_extract(payment_type, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS payment_type, payment_desc FROM payment_types
