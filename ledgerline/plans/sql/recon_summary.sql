-- Four reconciliation counts.
SELECT 'source_rows' AS metric, CAST(count(*) AS BIGINT) AS value FROM src_trades
UNION ALL
SELECT 'target_rows', CAST(count(*) AS BIGINT) FROM tgt_trades
UNION ALL
SELECT 'missing_in_target', CAST(count(*) AS BIGINT) FROM src_trades s
WHERE NOT EXISTS (SELECT 1 FROM tgt_trades t WHERE t.trade_id = s.trade_id)
UNION ALL
SELECT 'amount_mismatches', CAST(count(*) AS BIGINT)
FROM src_trades s JOIN tgt_trades t ON s.trade_id = t.trade_id
WHERE s.amount <> t.amount
