-- Settlement ids present in more than one target row.
SELECT settlement_id, CAST(count(*) AS BIGINT) AS occurrence_count
FROM tgt_settlements WHERE settlement_id IS NOT NULL
GROUP BY settlement_id HAVING count(*) > 1
