-- The enriched output of the end-to-end migration check.
WITH clean AS (
  SELECT trade_id, trade_ref, upper(commodity) AS commodity, commodity_code, amount, direction, desk_id,
         trade_date, status, loaded_at
  FROM (SELECT DISTINCT * FROM src_trades) WHERE amount IS NOT NULL AND trade_date IS NOT NULL
), e AS (
  SELECT s.trade_id, s.trade_ref, s.commodity_code, c.commodity_name, s.amount, c.currency, c.lot_size,
         CAST(s.amount * 100 AS HUGEINT) AS cents, s.trade_date, s.desk_id
  FROM clean s LEFT JOIN commodity_codes c ON s.commodity_code = c.commodity_code
), enriched AS (
  SELECT trade_id, trade_ref, commodity_code, commodity_name, amount, currency,
         CASE WHEN lot_size <> 0 THEN
         CAST(sign(cents) * ((2 * abs(cents) + abs(lot_size)) // (2 * abs(lot_size))) * sign(lot_size) AS DECIMAL(38,0)) * 0.01
       END::DECIMAL(18,2) AS trade_value_lots, trade_date, desk_id
  FROM e
), missing AS (
  SELECT * FROM enriched x WHERE NOT EXISTS (SELECT 1 FROM tgt_trades t WHERE t.trade_id = x.trade_id)
), mismatches AS (
  SELECT x.trade_id, x.amount AS source_amount, t.amount AS target_amount, abs(x.amount - t.amount) AS difference
  FROM enriched x JOIN tgt_trades t ON x.trade_id = t.trade_id WHERE x.amount <> t.amount
), unmatched AS (
  SELECT * FROM clean s WHERE NOT EXISTS (SELECT 1 FROM commodity_codes c WHERE c.commodity_code = s.commodity_code)
)
SELECT * FROM enriched
