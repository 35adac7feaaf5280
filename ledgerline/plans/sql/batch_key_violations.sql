-- Per batch date: rows, NULL-key rows, repeated keys and their rows.
WITH per_key AS (
  SELECT batch_date, trade_id, count(*) AS n FROM trade_batches GROUP BY batch_date, trade_id
)
SELECT batch_date,
       CAST(sum(n) AS BIGINT) AS total_rows,
       CAST(coalesce(sum(n) FILTER (WHERE trade_id IS NULL), 0) AS BIGINT) AS null_key_rows,
       CAST(count(*) FILTER (WHERE trade_id IS NOT NULL AND n > 1) AS BIGINT) AS duplicate_keys,
       CAST(coalesce(sum(n) FILTER (WHERE trade_id IS NOT NULL AND n > 1), 0) AS BIGINT) AS duplicate_rows
FROM per_key GROUP BY batch_date
