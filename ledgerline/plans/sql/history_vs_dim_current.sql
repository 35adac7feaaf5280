-- Newest audit-log version against the current type 2 row.
WITH newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id
                                 ORDER BY updated_at DESC NULLS LAST, version_id DESC) AS rn
    FROM trade_versions) WHERE rn = 1
), cur AS (SELECT * FROM dim_trades WHERE is_current)
SELECT n.trade_id, n.amount AS history_amount, c.amount AS dim_amount,
       n.status AS history_status, c.status AS dim_status
FROM newest n JOIN cur c ON n.trade_id = c.trade_id
WHERE coalesce(n.amount <> c.amount, false) OR coalesce(n.status <> c.status, false)
