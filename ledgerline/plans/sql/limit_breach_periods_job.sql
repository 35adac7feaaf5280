-- Unbroken runs of dates on which a commodity's net position was above 50000.
WITH days AS (
  SELECT commodity, trade_date,
         coalesce(sum(CASE WHEN direction = 'BUY' THEN amount ELSE -amount END), 0) AS moved
  FROM src_trades WHERE trade_date IS NOT NULL GROUP BY ALL
), positions AS (
  SELECT commodity, trade_date, sum(moved) OVER w AS position, lead(trade_date) OVER w AS next_date
  FROM days WINDOW w AS (PARTITION BY commodity ORDER BY trade_date)
), runs AS (
  SELECT *, count(*) FILTER (position <= 50000) OVER (PARTITION BY commodity ORDER BY trade_date) AS run FROM positions
)
SELECT commodity, min(trade_date) AS breach_start,
       CASE WHEN bool_or(next_date IS NULL) THEN NULL ELSE max(next_date) END AS breach_end,
       CAST(max(position) AS DECIMAL(28,2)) AS peak_position
FROM runs WHERE position > 50000 GROUP BY commodity, run
