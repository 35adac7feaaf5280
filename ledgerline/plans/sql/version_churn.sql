-- Newest row per trade with its version count and churn flag.
SELECT trade_id, trade_ref, amount, status, version_count,
       CASE WHEN version_count > 3 THEN 'HIGH_CHURN' ELSE 'NORMAL' END AS churn_flag, updated_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_id
                               ORDER BY updated_at DESC NULLS LAST, version_id DESC) AS rn,
         CAST(count(*) OVER (PARTITION BY trade_id) AS BIGINT) AS version_count
  FROM trade_versions
) WHERE rn = 1
