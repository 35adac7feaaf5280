-- The twenty largest amount breaks.
SELECT s.trade_id, s.trade_ref, s.amount AS source_amount, t.amount AS target_amount,
       abs(s.amount - t.amount) AS difference
FROM src_trades s JOIN tgt_trades t ON s.trade_id = t.trade_id
WHERE s.amount <> t.amount
ORDER BY difference DESC, s.trade_id, t.amount
LIMIT 20
