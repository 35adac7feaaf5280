-- Audit-log versions captured more than a day after updated_at, once each.
SELECT version_id, trade_id, updated_at, captured_at,
       CAST(epoch(captured_at) - epoch(updated_at) AS BIGINT) AS delay_seconds
FROM (SELECT DISTINCT version_id, trade_id, updated_at, captured_at FROM trade_versions)
WHERE epoch(captured_at) - epoch(updated_at) > 86400
