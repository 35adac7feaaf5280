-- Clean extract rows: one per distinct row passing the amount and date tests.
WITH distinct_rows AS (
  SELECT trade_id, commodity, amount, trade_date, desk_id, count(*) AS copies
  FROM raw_trade_extract GROUP BY ALL
), parsed AS (
  SELECT *, translate(regexp_replace(amount, '^\s+|\s+$', '', 'g'), '{{unicode_digits}}', '{{ascii_digits}}') AS norm
  FROM distinct_rows
), classified AS (
  SELECT *,
    CASE WHEN regexp_full_match(norm, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(norm AS DECIMAL(18,2)) END AS value,
    CASE WHEN amount IS NULL OR amount IN ('N/A', 'NULL', 'null', 'na', 'NA', 'NaN', 'nan', '')
              OR NOT regexp_full_match(norm, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              OR TRY_CAST(norm AS DECIMAL(18,2)) IS NULL THEN 'remove_bad_amount'
         WHEN trade_date IS NULL OR trade_date = '' THEN 'remove_missing_date'
    END AS step
  FROM parsed
)
SELECT trade_id, upper(commodity) AS commodity, value AS amount, trade_date, desk_id
FROM classified WHERE step IS NULL
