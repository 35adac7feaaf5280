-- Original rows, trade id groups (NULL as one) and their difference.
SELECT 'original_rows' AS metric, CAST(count(*) AS BIGINT) AS value FROM tgt_trades
UNION ALL
SELECT 'deduped_rows', CAST(count(*) AS BIGINT) FROM (SELECT trade_id FROM tgt_trades GROUP BY trade_id)
UNION ALL
SELECT 'removed_rows', CAST((SELECT count(*) FROM tgt_trades)
                          - (SELECT count(*) FROM (SELECT trade_id FROM tgt_trades GROUP BY trade_id)) AS BIGINT)
