-- Codes listed more than once in the lookup.
SELECT commodity_code, CAST(count(*) AS BIGINT) AS occurrence_count
FROM commodity_codes WHERE commodity_code IS NOT NULL
GROUP BY commodity_code HAVING count(*) > 1
