-- Source snapshot: repeats once, amount and trade date present, commodity upper-cased.
SELECT trade_id, trade_ref, upper(commodity) AS commodity, commodity_code, amount, direction, desk_id,
       trade_date, status, loaded_at
FROM (SELECT DISTINCT * FROM src_trades)
WHERE amount IS NOT NULL AND trade_date IS NOT NULL
