-- Gross and net positions per commodity against a limit of 50000.
SELECT commodity,
       CAST(coalesce(sum(amount) FILTER (WHERE direction = 'BUY'), 0) AS DECIMAL(28,2)) AS gross_buy,
       CAST(coalesce(sum(amount) FILTER (WHERE direction = 'SELL'), 0) AS DECIMAL(28,2)) AS gross_sell,
       CAST(coalesce(sum(CASE WHEN direction = 'BUY' THEN amount ELSE -amount END), 0) AS DECIMAL(28,2)) AS net_position,
       CASE WHEN coalesce(sum(CASE WHEN direction = 'BUY' THEN amount ELSE -amount END), 0) > 50000
            THEN 'BREACHED' ELSE 'OK' END AS status
FROM src_trades GROUP BY commodity
ORDER BY net_position DESC
