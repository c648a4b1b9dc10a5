-- Estimated and actual time texts of every decoded listing (DuckDB).
WITH ff AS (
  SELECT file_name, arg_min(body, (landed_at, file_id)) AS body FROM landed_files GROUP BY file_name
), ok AS (
  SELECT * FROM ff WHERE json_valid(body) AND json_type(body, '$.response') = 'ARRAY'
), ex AS (
  SELECT file_name, body, unnest(range(CAST(json_array_length(body, '$.response') AS BIGINT))) AS i FROM ok
), lr AS (
  SELECT file_name,
         regexp_extract(file_name, 'home_iata=([^/]+)/', 1) AS home_iata,
         regexp_extract(file_name, 'direction=([^/]+)/', 1) AS direction,
         to_timestamp(CAST(regexp_extract(file_name, '/([0-9]+)\.json$', 1) AS BIGINT)) AS polled_at,
         CAST(i AS INTEGER) AS src_pos,
         json_extract_string(body, '$.response[' || i || '].airline_iata') AS airline_iata,
         json_extract_string(body, '$.response[' || i || '].flight_iata') AS flight_iata,
         json_extract_string(body, '$.response[' || i || '].flight_number') AS flight_number,
         json_extract_string(body, '$.response[' || i || '].cs_airline_iata') AS cs_airline_iata,
         json_extract_string(body, '$.response[' || i || '].cs_flight_number') AS cs_flight_number,
         json_extract_string(body, '$.response[' || i || '].dep_iata') AS dep_iata,
         json_extract_string(body, '$.response[' || i || '].dep_terminal') AS dep_terminal,
         json_extract_string(body, '$.response[' || i || '].dep_time') AS dep_time,
         json_extract_string(body, '$.response[' || i || '].dep_time_utc') AS dep_time_utc,
         json_extract_string(body, '$.response[' || i || '].dep_estimated') AS dep_estimated,
         json_extract_string(body, '$.response[' || i || '].dep_actual') AS dep_actual,
         json_extract_string(body, '$.response[' || i || '].arr_iata') AS arr_iata,
         json_extract_string(body, '$.response[' || i || '].arr_terminal') AS arr_terminal,
         json_extract_string(body, '$.response[' || i || '].arr_time') AS arr_time,
         json_extract_string(body, '$.response[' || i || '].arr_time_utc') AS arr_time_utc,
         json_extract_string(body, '$.response[' || i || '].arr_estimated') AS arr_estimated,
         json_extract_string(body, '$.response[' || i || '].arr_actual') AS arr_actual,
         json_extract_string(body, '$.response[' || i || '].status') AS status,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.response[' || i || '].delayed'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.response[' || i || '].delayed') AS INTEGER) END AS delayed,
         CASE WHEN regexp_full_match(json_extract_string(body, '$.response[' || i || '].duration'), '[+-]?[0-9]+') THEN TRY_CAST(json_extract_string(body, '$.response[' || i || '].duration') AS INTEGER) END AS duration
  FROM ex
)
SELECT file_name, src_pos, dep_estimated, dep_actual, arr_estimated, arr_actual FROM lr
