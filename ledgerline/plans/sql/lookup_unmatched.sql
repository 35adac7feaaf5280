-- Source trades whose commodity code is not in the lookup.
SELECT s.* FROM src_trades s
WHERE NOT EXISTS (SELECT 1 FROM commodity_codes c WHERE c.commodity_code = s.commodity_code)
