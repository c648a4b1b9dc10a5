-- Landed files that cannot be decoded, with the reason (DuckDB).
SELECT file_id, file_name, landed_at,
       CASE WHEN NOT json_valid(body) THEN 'invalid_json' ELSE 'no_response' END AS reason
FROM landed_files WHERE NOT json_valid(body) OR coalesce(json_type(body, '$.response'), '') <> 'ARRAY'
