-- Top-level fields of the metadata documents with their value types.
WITH documents AS (
  SELECT row_number() OVER () AS row_id, CAST(metadata_json AS JSON) AS document
  FROM trade_metadata WHERE json_valid(metadata_json) AND json_type(metadata_json) = 'OBJECT'
), fields AS (SELECT row_id, document, unnest(json_keys(document)) AS field_name FROM documents), typed AS (
  SELECT DISTINCT row_id, field_name,
         json_type(document, '$."' || replace(field_name, '"', '\"') || '"') AS kind FROM fields
)
SELECT field_name, CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                             WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS row_count
FROM typed GROUP BY ALL
