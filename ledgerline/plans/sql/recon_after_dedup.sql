-- Mismatches against the target reduced to its first load per trade.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY loaded_at, amount NULLS LAST) AS rn
  FROM tgt_trades WHERE trade_id IS NOT NULL
), first_load AS (SELECT * FROM ranked WHERE rn = 1)
SELECT s.trade_id, s.trade_ref, s.amount AS source_amount, f.amount AS target_amount,
       abs(s.amount - f.amount) AS difference
FROM src_trades s JOIN first_load f ON s.trade_id = f.trade_id
WHERE s.amount <> f.amount
