-- Pairs whose row counts differ.
WITH c AS (
  SELECT 'trades' AS table_name, (SELECT count(*) FROM src_trades) AS s, (SELECT count(*) FROM tgt_trades) AS t
  UNION ALL
  SELECT 'settlements', (SELECT count(*) FROM src_settlements), (SELECT count(*) FROM tgt_settlements)
)
SELECT table_name, CAST(s AS BIGINT) AS source_rows, CAST(t AS BIGINT) AS target_rows,
       CAST(s - t AS BIGINT) AS difference, 'FAIL' AS status
FROM c WHERE s <> t
