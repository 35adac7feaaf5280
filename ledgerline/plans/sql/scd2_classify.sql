-- Class of each trade of the 2024-07-01 batch against its active history row.
WITH batch AS (
  SELECT trade_id, trade_ref, amount, status, desk_id FROM (
    SELECT *, row_number() OVER (
      PARTITION BY trade_id
      ORDER BY received_at DESC NULLS LAST, trade_ref DESC NULLS LAST, amount DESC NULLS LAST,
               status DESC NULLS LAST, desk_id DESC NULLS LAST) AS rn
    FROM trade_batches WHERE trade_id IS NOT NULL AND batch_date = DATE '2024-07-01'
  ) WHERE rn = 1
), active AS (SELECT * FROM dim_trades WHERE is_current), classified AS (
  SELECT b.*, a.amount AS old_amount, a.status AS old_status, a.trade_ref AS old_ref, a.desk_id AS old_desk,
         a.valid_from AS old_from,
         CASE WHEN a.trade_id IS NULL THEN 'NEW'
              WHEN coalesce(a.amount <> b.amount, false) OR coalesce(a.status <> b.status, false) THEN 'CHANGED'
              ELSE 'UNCHANGED' END AS change_type
  FROM batch b LEFT JOIN active a ON a.trade_id = b.trade_id
)
SELECT trade_id, change_type, old_amount, amount AS new_amount, old_status, status AS new_status
FROM classified
