-- Unmatched codes with their number of trades.
SELECT commodity_code, CAST(count(*) AS BIGINT) AS trade_rows FROM src_trades s
WHERE NOT EXISTS (SELECT 1 FROM commodity_codes c WHERE c.commodity_code = s.commodity_code)
GROUP BY commodity_code
