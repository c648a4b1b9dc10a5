-- Lookup codes listed more than once or missing (DuckDB).
SELECT 'airports' AS lookup, iata_code, CAST(count(*) AS INTEGER) AS rows, list(name ORDER BY dim_pos) AS names, min(dim_pos) AS first_dim_pos
FROM airports GROUP BY iata_code HAVING count(*) > 1 OR iata_code IS NULL
UNION ALL
SELECT 'airlines', iata_code, CAST(count(*) AS INTEGER), list(name ORDER BY dim_pos), min(dim_pos)
FROM airlines GROUP BY iata_code HAVING count(*) > 1 OR iata_code IS NULL
