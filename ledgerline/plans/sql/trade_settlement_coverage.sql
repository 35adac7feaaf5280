-- Source trades against the sum of their source settlements.
WITH s AS (
  SELECT trade_id, count(*) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS paid
  FROM src_settlements GROUP BY trade_id
)
SELECT t.trade_id, t.trade_ref, t.amount, CAST(coalesce(s.n, 0) AS BIGINT) AS settlement_rows,
       s.paid AS settled_amount,
       CAST(t.amount - coalesce(s.paid, 0) AS DECIMAL(29,2)) AS outstanding,
       CASE WHEN coalesce(s.n, 0) = 0 THEN 'UNSETTLED'
            WHEN t.amount IS NULL OR s.paid IS NULL THEN 'UNKNOWN'
            WHEN s.paid < t.amount THEN 'PARTIAL'
            WHEN s.paid = t.amount THEN 'SETTLED'
            ELSE 'OVER_SETTLED' END AS coverage_status
FROM src_trades t LEFT JOIN s ON s.trade_id = t.trade_id
