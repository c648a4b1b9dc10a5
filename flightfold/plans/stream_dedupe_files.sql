-- Landed files by name: first landing and landing count (DuckDB).
SELECT file_name, arg_min(file_id, (landed_at, file_id)) AS file_id, min(landed_at) AS landed_at,
       CAST(count(*) AS INTEGER) AS landings
FROM landed_files GROUP BY file_name
