-- Rows left and removed per cleaning step.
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
), n AS (
  SELECT sum(copies) AS n0, count(*) AS n1,
         count(*) FILTER (WHERE step IS NULL OR step = 'remove_missing_date') AS n2,
         count(*) FILTER (WHERE step IS NULL) AS n3
  FROM classified
)
SELECT 0 AS step_no, 'input' AS step, CAST(n0 AS BIGINT) AS rows_left, CAST(0 AS BIGINT) AS rows_removed FROM n
UNION ALL SELECT 1, 'remove_duplicates', CAST(n1 AS BIGINT), CAST(n0 - n1 AS BIGINT) FROM n
UNION ALL SELECT 2, 'remove_bad_amount', CAST(n2 AS BIGINT), CAST(n1 - n2 AS BIGINT) FROM n
UNION ALL SELECT 3, 'remove_missing_date', CAST(n3 AS BIGINT), CAST(n2 - n3 AS BIGINT) FROM n
UNION ALL SELECT 4, 'total', CAST(n3 AS BIGINT), CAST(n0 - n3 AS BIGINT) FROM n
