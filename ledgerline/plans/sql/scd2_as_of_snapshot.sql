-- Rows valid on 2024-04-01 under half-open validity.
SELECT * FROM dim_trades
WHERE valid_from <= DATE '2024-04-01'
  AND (valid_to > DATE '2024-04-01' OR (valid_to IS NULL AND is_current))
