-- Trade ids in more than one target row; NULL ids form one group.
SELECT trade_id, CAST(count(*) AS BIGINT) AS occurrence_count
FROM tgt_trades GROUP BY trade_id HAVING count(*) > 1
