-- Distinct versions of a trade sharing one updated_at.
SELECT trade_id, updated_at, CAST(count(DISTINCT version_id) AS BIGINT) AS versions
FROM trade_versions WHERE updated_at IS NOT NULL
GROUP BY trade_id, updated_at HAVING count(DISTINCT version_id) > 1
