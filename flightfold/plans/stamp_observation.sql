-- Each poll's London wall-clock observation stamp (DuckDB).
WITH fp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY landed_at, file_name, home_iata, direction, polled_at) AS rn
    FROM polls) WHERE rn = 1
)
SELECT poll_id, timezone('Europe/London', polled_at) AS stamp FROM fp
