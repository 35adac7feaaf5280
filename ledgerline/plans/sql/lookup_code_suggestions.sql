-- Unmatched codes with lookup codes equal to them up to case and white space.
WITH unmatched AS (
  SELECT commodity_code, CAST(count(*) AS BIGINT) AS trade_rows FROM src_trades s
  WHERE NOT EXISTS (SELECT 1 FROM commodity_codes c WHERE c.commodity_code = s.commodity_code)
  GROUP BY commodity_code
), candidates AS (
  SELECT DISTINCT commodity_code AS suggested_code FROM commodity_codes WHERE commodity_code IS NOT NULL
)
SELECT u.commodity_code, u.trade_rows, c.suggested_code
FROM unmatched u LEFT JOIN candidates c
  ON upper(regexp_replace(u.commodity_code, '\s+', '', 'g')) = upper(regexp_replace(c.suggested_code, '\s+', '', 'g'))
