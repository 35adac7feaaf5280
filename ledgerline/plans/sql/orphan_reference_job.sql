-- Trades absent from the target that other tables refer to, with their rows.
WITH referring AS (
  SELECT trade_id, 1 AS s, 0 AS v, 0 AS m, 0 AS h FROM tgt_settlements
  UNION ALL SELECT trade_id, 0, 1, 0, 0 FROM trade_versions
  UNION ALL SELECT trade_id, 0, 0, 1, 0 FROM trade_metadata
  UNION ALL SELECT trade_id, 0, 0, 0, 1 FROM dim_trades
)
SELECT trade_id, CAST(sum(s) AS BIGINT) AS settlement_rows, CAST(sum(v) AS BIGINT) AS version_rows,
       CAST(sum(m) AS BIGINT) AS metadata_rows, CAST(sum(h) AS BIGINT) AS history_rows
FROM referring r
WHERE trade_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tgt_trades t WHERE t.trade_id = r.trade_id)
GROUP BY trade_id
