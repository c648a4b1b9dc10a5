-- Polls whose reply landed more than once (DuckDB).
SELECT poll_id, arg_min(home_iata, landed_at) AS home_iata, arg_min(direction, landed_at) AS direction,
       CAST(count(*) AS INTEGER) AS landings, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM polls GROUP BY poll_id HAVING count(*) > 1
