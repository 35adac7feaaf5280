-- Per column: disagreeing pairs and NULL-against-value pairs.
SELECT 'trade_ref' AS column_name, CAST(count(*) FILTER (WHERE s.trade_ref <> t.trade_ref) AS BIGINT) AS mismatched_pairs, CAST(count(*) FILTER (WHERE (s.trade_ref IS NULL) <> (t.trade_ref IS NULL)) AS BIGINT) AS null_vs_value_pairs FROM src_trades s JOIN tgt_trades t ON s.trade_id = t.trade_id
UNION ALL
SELECT 'commodity' AS column_name, CAST(count(*) FILTER (WHERE s.commodity <> t.commodity) AS BIGINT) AS mismatched_pairs, CAST(count(*) FILTER (WHERE (s.commodity IS NULL) <> (t.commodity IS NULL)) AS BIGINT) AS null_vs_value_pairs FROM src_trades s JOIN tgt_trades t ON s.trade_id = t.trade_id
UNION ALL
SELECT 'commodity_code' AS column_name, CAST(count(*) FILTER (WHERE s.commodity_code <> t.commodity_code) AS BIGINT) AS mismatched_pairs, CAST(count(*) FILTER (WHERE (s.commodity_code IS NULL) <> (t.commodity_code IS NULL)) AS BIGINT) AS null_vs_value_pairs FROM src_trades s JOIN tgt_trades t ON s.trade_id = t.trade_id
UNION ALL
SELECT 'amount' AS column_name, CAST(count(*) FILTER (WHERE s.amount <> t.amount) AS BIGINT) AS mismatched_pairs, CAST(count(*) FILTER (WHERE (s.amount IS NULL) <> (t.amount IS NULL)) AS BIGINT) AS null_vs_value_pairs FROM src_trades s JOIN tgt_trades t ON s.trade_id = t.trade_id
UNION ALL
SELECT 'direction' AS column_name, CAST(count(*) FILTER (WHERE s.direction <> t.direction) AS BIGINT) AS mismatched_pairs, CAST(count(*) FILTER (WHERE (s.direction IS NULL) <> (t.direction IS NULL)) AS BIGINT) AS null_vs_value_pairs FROM src_trades s JOIN tgt_trades t ON s.trade_id = t.trade_id
UNION ALL
SELECT 'desk_id' AS column_name, CAST(count(*) FILTER (WHERE s.desk_id <> t.desk_id) AS BIGINT) AS mismatched_pairs, CAST(count(*) FILTER (WHERE (s.desk_id IS NULL) <> (t.desk_id IS NULL)) AS BIGINT) AS null_vs_value_pairs FROM src_trades s JOIN tgt_trades t ON s.trade_id = t.trade_id
UNION ALL
SELECT 'trade_date' AS column_name, CAST(count(*) FILTER (WHERE s.trade_date <> t.trade_date) AS BIGINT) AS mismatched_pairs, CAST(count(*) FILTER (WHERE (s.trade_date IS NULL) <> (t.trade_date IS NULL)) AS BIGINT) AS null_vs_value_pairs FROM src_trades s JOIN tgt_trades t ON s.trade_id = t.trade_id
UNION ALL
SELECT 'status' AS column_name, CAST(count(*) FILTER (WHERE s.status <> t.status) AS BIGINT) AS mismatched_pairs, CAST(count(*) FILTER (WHERE (s.status IS NULL) <> (t.status IS NULL)) AS BIGINT) AS null_vs_value_pairs FROM src_trades s JOIN tgt_trades t ON s.trade_id = t.trade_id
UNION ALL
SELECT 'loaded_at' AS column_name, CAST(count(*) FILTER (WHERE s.loaded_at <> t.loaded_at) AS BIGINT) AS mismatched_pairs, CAST(count(*) FILTER (WHERE (s.loaded_at IS NULL) <> (t.loaded_at IS NULL)) AS BIGINT) AS null_vs_value_pairs FROM src_trades s JOIN tgt_trades t ON s.trade_id = t.trade_id
