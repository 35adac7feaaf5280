-- Newest audit-log row per trade: greatest updated_at (NULL lowest), then greatest version_id.
SELECT version_id, trade_id, trade_ref, amount, status, updated_at, captured_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_id
                               ORDER BY updated_at DESC NULLS LAST, version_id DESC) AS rn
  FROM trade_versions
) WHERE rn = 1
