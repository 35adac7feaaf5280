-- The four metadata fields of each row; all NULL when the text is not one JSON object.
SELECT trade_id, trade_ref,
       json_extract_string(j, '$.counterparty') AS counterparty,
       json_extract_string(j, '$.settlement_date') AS settlement_date,
       json_extract_string(j, '$.currency') AS currency,
       json_extract_string(j, '$.broker_id') AS broker_id,
       loaded_at
FROM (SELECT *, CASE WHEN json_type(valid_text) = 'OBJECT' THEN valid_text END AS j
      FROM (SELECT *, CASE WHEN json_valid(metadata_json) THEN metadata_json END AS valid_text
            FROM trade_metadata))
