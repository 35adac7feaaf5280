-- Source trades with lookup columns and the value in lots, rounded half away from zero.
-- The quotient is formed in integer cents so that ties round exactly.
WITH e AS (
  SELECT s.trade_id, s.trade_ref, s.commodity_code, c.commodity_name, s.amount, c.lot_size,
         CAST(s.amount * 100 AS HUGEINT) AS cents, c.currency, s.desk_id
  FROM src_trades s LEFT JOIN commodity_codes c ON s.commodity_code = c.commodity_code
)
SELECT trade_id, trade_ref, commodity_code, commodity_name, amount, lot_size,
       CASE WHEN lot_size <> 0 THEN
         CAST(sign(cents) * ((2 * abs(cents) + abs(lot_size)) // (2 * abs(lot_size))) * sign(lot_size) AS DECIMAL(38,0)) * 0.01
       END::DECIMAL(18,2) AS trade_value_lots,
       currency, desk_id
FROM e
