-- Distinct target rows occurring two or more times.
SELECT trade_id, trade_ref, commodity, commodity_code, amount, direction, desk_id, trade_date, status, loaded_at,
       CAST(count(*) AS BIGINT) AS occurrence_count
FROM tgt_trades
GROUP BY ALL
HAVING count(*) > 1
