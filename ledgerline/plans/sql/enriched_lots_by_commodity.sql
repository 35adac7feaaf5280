-- Rows, amount and value in lots per commodity name after enrichment.
WITH e AS (
  SELECT c.commodity_name, s.amount, c.lot_size, CAST(s.amount * 100 AS HUGEINT) AS cents
  FROM src_trades s LEFT JOIN commodity_codes c ON s.commodity_code = c.commodity_code
), l AS (SELECT commodity_name, amount, CASE WHEN lot_size <> 0 THEN
         CAST(sign(cents) * ((2 * abs(cents) + abs(lot_size)) // (2 * abs(lot_size))) * sign(lot_size) AS DECIMAL(38,0)) * 0.01
       END::DECIMAL(18,2) AS lots FROM e)
SELECT commodity_name, CAST(count(*) AS BIGINT) AS trade_rows,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_amount,
       CAST(coalesce(sum(lots), 0) AS DECIMAL(28,2)) AS total_lots
FROM l GROUP BY commodity_name
