-- Per settlement column: disagreeing pairs and NULL-against-value pairs.
SELECT 'trade_id' AS column_name, CAST(count(*) FILTER (WHERE s.trade_id <> t.trade_id) AS BIGINT) AS mismatched_pairs, CAST(count(*) FILTER (WHERE (s.trade_id IS NULL) <> (t.trade_id IS NULL)) AS BIGINT) AS null_vs_value_pairs FROM src_settlements s JOIN tgt_settlements t ON s.settlement_id = t.settlement_id
UNION ALL
SELECT 'settle_date' AS column_name, CAST(count(*) FILTER (WHERE s.settle_date <> t.settle_date) AS BIGINT) AS mismatched_pairs, CAST(count(*) FILTER (WHERE (s.settle_date IS NULL) <> (t.settle_date IS NULL)) AS BIGINT) AS null_vs_value_pairs FROM src_settlements s JOIN tgt_settlements t ON s.settlement_id = t.settlement_id
UNION ALL
SELECT 'amount' AS column_name, CAST(count(*) FILTER (WHERE s.amount <> t.amount) AS BIGINT) AS mismatched_pairs, CAST(count(*) FILTER (WHERE (s.amount IS NULL) <> (t.amount IS NULL)) AS BIGINT) AS null_vs_value_pairs FROM src_settlements s JOIN tgt_settlements t ON s.settlement_id = t.settlement_id
UNION ALL
SELECT 'currency' AS column_name, CAST(count(*) FILTER (WHERE s.currency <> t.currency) AS BIGINT) AS mismatched_pairs, CAST(count(*) FILTER (WHERE (s.currency IS NULL) <> (t.currency IS NULL)) AS BIGINT) AS null_vs_value_pairs FROM src_settlements s JOIN tgt_settlements t ON s.settlement_id = t.settlement_id
UNION ALL
SELECT 'counterparty' AS column_name, CAST(count(*) FILTER (WHERE s.counterparty <> t.counterparty) AS BIGINT) AS mismatched_pairs, CAST(count(*) FILTER (WHERE (s.counterparty IS NULL) <> (t.counterparty IS NULL)) AS BIGINT) AS null_vs_value_pairs FROM src_settlements s JOIN tgt_settlements t ON s.settlement_id = t.settlement_id
