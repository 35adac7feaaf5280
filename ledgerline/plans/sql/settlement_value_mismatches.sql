-- Matched settlements whose amounts differ.
SELECT s.settlement_id, s.trade_id, s.amount AS source_amount, t.amount AS target_amount,
       abs(s.amount - t.amount) AS difference
FROM src_settlements s JOIN tgt_settlements t ON s.settlement_id = t.settlement_id
WHERE s.amount <> t.amount
