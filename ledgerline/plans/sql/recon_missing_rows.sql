-- Source trades whose trade_id equals no non-null target trade_id.
SELECT s.*
FROM src_trades s
WHERE NOT EXISTS (SELECT 1 FROM tgt_trades t WHERE t.trade_id = s.trade_id)
