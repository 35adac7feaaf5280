-- Edits that give the target one row per source trade with the source's amount.
WITH kept AS (
  SELECT trade_id, amount, count(*) OVER (PARTITION BY trade_id) AS n FROM tgt_trades
  QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY loaded_at NULLS LAST, amount NULLS LAST) = 1
), compared AS (
  SELECT coalesce(s.trade_id, k.trade_id) AS trade_id, s.amount AS source_amount, k.amount AS target_amount, k.n,
         CASE WHEN k.n IS NULL THEN 'INSERT' WHEN s.trade_id IS NULL THEN 'DELETE'
              WHEN s.amount IS DISTINCT FROM k.amount THEN 'UPDATE' WHEN k.n > 1 THEN 'DEDUPLICATE' END AS action
  FROM src_trades s FULL JOIN kept k ON s.trade_id = k.trade_id
)
SELECT trade_id, action, source_amount, target_amount,
       CAST(CASE action WHEN 'INSERT' THEN 0 WHEN 'DELETE' THEN n ELSE n - 1 END AS BIGINT) AS rows_to_delete
FROM compared WHERE action IS NOT NULL
