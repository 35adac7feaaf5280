-- Joined pairs whose statuses are both present and differ.
SELECT s.trade_id, s.trade_ref, s.status AS source_status, t.status AS target_status
FROM src_trades s JOIN tgt_trades t ON s.trade_id = t.trade_id
WHERE s.status <> t.status
