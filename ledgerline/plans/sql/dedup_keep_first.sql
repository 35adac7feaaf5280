-- First-loaded row per trade id group; ties on loaded_at go to the least row.
SELECT trade_id, trade_ref, commodity, commodity_code, amount, direction, desk_id, trade_date, status, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY trade_id
    ORDER BY loaded_at ASC NULLS LAST, trade_ref ASC NULLS FIRST, commodity ASC NULLS FIRST,
             commodity_code ASC NULLS FIRST, amount ASC NULLS FIRST, direction ASC NULLS FIRST,
             desk_id ASC NULLS FIRST, trade_date ASC NULLS FIRST, status ASC NULLS FIRST) AS rn
  FROM tgt_trades
) WHERE rn = 1
