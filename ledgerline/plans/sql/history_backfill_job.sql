-- The type 2 history that the audit log describes: one row per change of
-- amount or status between a trade's days.
WITH states AS (
  SELECT trade_id, trade_ref, amount, status, CAST(updated_at AS DATE) AS day
  FROM (SELECT DISTINCT ON (version_id) * FROM trade_versions WHERE updated_at IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY trade_id, CAST(updated_at AS DATE)
                             ORDER BY updated_at DESC, version_id DESC) = 1
), opened AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY trade_id ORDER BY day)
  QUALIFY row_number() OVER w = 1 OR amount IS DISTINCT FROM lag(amount) OVER w
          OR status IS DISTINCT FROM lag(status) OVER w
)
SELECT trade_id, trade_ref, amount, status, lead(day) OVER w IS NULL AS is_current,
       day AS valid_from, lead(day) OVER w AS valid_to
FROM opened WINDOW w AS (PARTITION BY trade_id ORDER BY day)
