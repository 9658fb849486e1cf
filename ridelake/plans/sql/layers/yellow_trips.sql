-- Raw yellow trips with the letter codes of older files translated; stands before the landed table of that name.
SELECT * REPLACE (
  CASE trim(upper(vendor_id), E' \t\r\n') WHEN 'CMT' THEN '1' WHEN 'VTS' THEN '2' ELSE vendor_id END AS vendor_id,
  CASE trim(upper(store_and_fwd_flag), E' \t\r\n') WHEN 'N' THEN '0' WHEN 'Y' THEN '1' ELSE store_and_fwd_flag END AS store_and_fwd_flag,
  CASE trim(upper(payment_type), E' \t\r\n')
    WHEN 'CRD' THEN '1' WHEN 'CREDIT' THEN '1' WHEN 'CSH' THEN '2' WHEN 'CASH' THEN '2' WHEN 'NOC' THEN '3' WHEN 'NO CHARGE' THEN '3'
    WHEN 'DIS' THEN '4' WHEN 'DISPUTE' THEN '4' WHEN 'UNK' THEN '5' WHEN 'UNKNOWN' THEN '5' ELSE payment_type END AS payment_type)
FROM main.yellow_trips
