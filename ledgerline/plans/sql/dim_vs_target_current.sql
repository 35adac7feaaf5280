-- Current type 2 rows against the target's first load per trade.
WITH first_load AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY loaded_at, amount NULLS LAST) AS rn
    FROM tgt_trades WHERE trade_id IS NOT NULL) WHERE rn = 1
), cur AS (SELECT * FROM dim_trades WHERE is_current)
SELECT c.trade_id, c.amount AS dim_amount, f.amount AS target_amount, c.status AS dim_status, f.status AS target_status
FROM cur c JOIN first_load f ON c.trade_id = f.trade_id
WHERE coalesce(c.amount <> f.amount, false) OR coalesce(c.status <> f.status, false)
