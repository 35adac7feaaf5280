-- Four settlement reconciliation counts.
SELECT 'source_rows' AS metric, CAST(count(*) AS BIGINT) AS value FROM src_settlements
UNION ALL
SELECT 'target_rows', CAST(count(*) AS BIGINT) FROM tgt_settlements
UNION ALL
SELECT 'missing_in_target', CAST(count(*) AS BIGINT) FROM src_settlements s
WHERE NOT EXISTS (SELECT 1 FROM tgt_settlements t WHERE t.settlement_id = s.settlement_id)
UNION ALL
SELECT 'amount_mismatches', CAST(count(*) AS BIGINT)
FROM src_settlements s JOIN tgt_settlements t ON s.settlement_id = t.settlement_id
WHERE s.amount <> t.amount
