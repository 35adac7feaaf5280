-- Mismatched trade pairs by how the amount broke.
WITH pairs AS (
  SELECT s.amount AS src, t.amount AS tgt, abs(s.amount - t.amount) AS diff
  FROM src_trades s JOIN tgt_trades t ON s.trade_id = t.trade_id
  WHERE s.amount <> t.amount
), kinds AS (
  SELECT diff,
    CASE WHEN tgt - src = 1.00 THEN 'PLUS_ONE'
         WHEN tgt - src = -0.01 THEN 'CENT_LOST'
         WHEN tgt = trunc(src) AND src <> trunc(src) THEN 'CENTS_DROPPED'
         WHEN tgt IN (src * 10, src * 100, src * 1000) OR src IN (tgt * 10, tgt * 100, tgt * 1000) THEN 'POINT_SHIFTED'
         ELSE 'OTHER' END AS kind
  FROM pairs
), names(kind, ord) AS (
  VALUES ('PLUS_ONE', 1), ('CENT_LOST', 2), ('CENTS_DROPPED', 3), ('POINT_SHIFTED', 4), ('OTHER', 5)
)
SELECT n.kind AS break_kind, CAST(count(k.kind) AS BIGINT) AS pairs,
       CAST(coalesce(sum(k.diff), 0) AS DECIMAL(28,2)) AS total_difference
FROM names n LEFT JOIN kinds k ON k.kind = n.kind
GROUP BY n.kind, n.ord
