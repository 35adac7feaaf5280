SELECT settlement_id, s.trade_id, s.amount AS source_amount, t.amount AS target_amount,
       CAST(abs(s.amount - t.amount) AS DECIMAL(19, 2)) AS difference
FROM src_settlements s
JOIN (SELECT settlement_id, min(amount) AS amount FROM tgt_settlements GROUP BY settlement_id) t USING (settlement_id)
WHERE s.amount <> t.amount
