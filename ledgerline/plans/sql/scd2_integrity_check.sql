-- Type 2 rule breaks per trade; overlaps found by comparing every pair of rows of a trade.
WITH d AS (
  SELECT *, row_number() OVER () AS rid,
         coalesce(is_current, false) AS act,
         CASE WHEN valid_to IS NOT NULL THEN valid_to
              WHEN coalesce(is_current, false) THEN DATE '9999-12-31' END AS stop
  FROM dim_trades
), e AS (
  SELECT * FROM d WHERE stop IS NOT NULL AND valid_from IS NOT NULL AND NOT coalesce(valid_to <= valid_from, false)
), overlapping AS (
  SELECT DISTINCT a.trade_id, a.rid FROM e a JOIN e b
    ON a.trade_id = b.trade_id AND a.rid <> b.rid AND a.valid_from < b.stop AND b.valid_from < a.stop
), issues AS (
  SELECT trade_id, 'MULTIPLE_CURRENT' AS issue, count(*) AS row_count FROM d WHERE act GROUP BY trade_id HAVING count(*) > 1
  UNION ALL
  SELECT trade_id, 'CURRENT_WITH_END', count(*) FROM d WHERE act AND valid_to IS NOT NULL GROUP BY trade_id
  UNION ALL
  SELECT trade_id, 'CLOSED_WITHOUT_END', count(*) FROM d WHERE NOT act AND valid_to IS NULL GROUP BY trade_id
  UNION ALL
  SELECT trade_id, 'EMPTY_INTERVAL', count(*) FROM d WHERE valid_to <= valid_from GROUP BY trade_id
  UNION ALL
  SELECT trade_id, 'OVERLAP', count(*) FROM overlapping GROUP BY trade_id
)
SELECT trade_id, issue, CAST(row_count AS BIGINT) AS row_count FROM issues
