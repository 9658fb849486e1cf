-- uses: pay_lookup, rate_lookup
SELECT f.feed, 'payment' AS lookup, p.payment_type AS code, p.payment_desc AS description
FROM pay_lookup p, (VALUES ('yellow'), ('green')) f(feed)
UNION ALL
SELECT f.feed, 'rate', r.rate_key, r.rate_desc
FROM rate_lookup r, (VALUES ('yellow'), ('green')) f(feed)
