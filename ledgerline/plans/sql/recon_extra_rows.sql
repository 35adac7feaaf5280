-- Target rows whose trade_id has no source trade; NULL ids always qualify.
SELECT t.*
FROM tgt_trades t
WHERE NOT EXISTS (SELECT 1 FROM src_trades s WHERE s.trade_id = t.trade_id)
