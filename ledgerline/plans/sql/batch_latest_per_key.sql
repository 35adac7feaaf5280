-- Latest received row per (batch_date, trade_id); ties go to the greatest row.
SELECT trade_id, trade_ref, amount, status, desk_id, batch_date, received_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY batch_date, trade_id
    ORDER BY received_at DESC NULLS LAST, trade_ref DESC NULLS LAST, amount DESC NULLS LAST,
             status DESC NULLS LAST, desk_id DESC NULLS LAST) AS rn
  FROM trade_batches WHERE trade_id IS NOT NULL
) WHERE rn = 1
