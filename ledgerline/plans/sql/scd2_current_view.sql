-- Active row of every trade.
SELECT * FROM dim_trades WHERE is_current
