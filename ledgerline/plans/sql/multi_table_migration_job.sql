-- Five counts of the migration check for trades and for settlements.
WITH clean_trades AS (
  SELECT * FROM (SELECT DISTINCT * FROM src_trades) WHERE amount IS NOT NULL AND trade_date IS NOT NULL
), trades AS (
  SELECT s.trade_id AS id, s.amount, c.commodity_code IS NULL AS unmatched, s.trade_ref
  FROM clean_trades s LEFT JOIN commodity_codes c ON s.commodity_code = c.commodity_code
), clean_settlements AS (
  SELECT * FROM (SELECT DISTINCT * FROM src_settlements) WHERE amount IS NOT NULL AND settle_date IS NOT NULL
), settlements AS (
  SELECT s.settlement_id AS id, s.amount, t.trade_id IS NULL AS unmatched
  FROM clean_settlements s LEFT JOIN src_trades t ON s.trade_id = t.trade_id
)
SELECT 'trades' AS table_name, 'total_source_rows' AS metric, count(*) AS value FROM trades
UNION ALL SELECT 'trades', 'total_target_rows', count(*) FROM tgt_trades
UNION ALL SELECT 'trades', 'missing_in_target', count(*) FROM trades
  WHERE NOT EXISTS (SELECT 1 FROM tgt_trades t WHERE t.trade_id = id)
UNION ALL SELECT 'trades', 'amount_mismatches', count(*) FROM trades s JOIN tgt_trades t ON t.trade_id = s.id
  WHERE s.amount <> t.amount
UNION ALL SELECT 'trades', 'unmatched_codes', count(*) FROM trades WHERE unmatched
UNION ALL SELECT 'settlements', 'total_source_rows', count(*) FROM settlements
UNION ALL SELECT 'settlements', 'total_target_rows', count(*) FROM tgt_settlements
UNION ALL SELECT 'settlements', 'missing_in_target', count(*) FROM settlements
  WHERE NOT EXISTS (SELECT 1 FROM tgt_settlements t WHERE t.settlement_id = id)
UNION ALL SELECT 'settlements', 'amount_mismatches', count(*)
  FROM settlements s JOIN tgt_settlements t ON t.settlement_id = s.id WHERE s.amount <> t.amount
UNION ALL SELECT 'settlements', 'unmatched_codes', count(*) FROM settlements WHERE unmatched
