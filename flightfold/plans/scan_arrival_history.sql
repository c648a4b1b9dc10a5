-- Legacy arrival history with types restored (DuckDB).
WITH hist AS (
  SELECT nullif(nullif(airline_name, 'NA'), '') AS airline_name,
         nullif(nullif(airport_name, 'NA'), '') AS airport_name,
         nullif(nullif(airline_iata, 'NA'), '') AS airline_iata,
         nullif(nullif(dep_iata, 'NA'), '') AS dep_iata,
         CASE WHEN regexp_full_match(replace(nullif(nullif(dep_time, 'NA'), ''), '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(nullif(nullif(dep_time, 'NA'), ''), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS dep_time,
         CASE WHEN regexp_full_match(replace(nullif(nullif(dep_time_utc, 'NA'), ''), '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(nullif(nullif(dep_time_utc, 'NA'), ''), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS dep_time_utc,
         nullif(nullif(arr_iata, 'NA'), '') AS arr_iata,
         nullif(nullif(arr_terminal, 'NA'), '') AS arr_terminal,
         CASE WHEN regexp_full_match(replace(nullif(nullif(arr_time, 'NA'), ''), '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(nullif(nullif(arr_time, 'NA'), ''), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS arr_time,
         CASE WHEN regexp_full_match(replace(nullif(nullif(arr_time_utc, 'NA'), ''), '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(nullif(nullif(arr_time_utc, 'NA'), ''), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS arr_time_utc,
         CASE WHEN regexp_full_match(replace(nullif(nullif(arr_actual, 'NA'), ''), '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(nullif(nullif(arr_actual, 'NA'), ''), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS arr_actual,
         CASE WHEN regexp_full_match(replace(nullif(nullif(arr_estimated, 'NA'), ''), '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(nullif(nullif(arr_estimated, 'NA'), ''), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS arr_estimated,
         nullif(nullif(status, 'NA'), '') AS status,
         CASE WHEN regexp_full_match(nullif(nullif(delayed, 'NA'), ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(nullif(delayed, 'NA'), '') AS INTEGER) END AS delayed,
         CASE WHEN regexp_full_match(replace(nullif(nullif(stamp, 'NA'), ''), '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(nullif(nullif(stamp, 'NA'), ''), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS stamp,
         row_number() OVER () - 1 AS hist_pos
  FROM arrival_history
)
SELECT airline_name, airport_name, airline_iata, dep_iata, dep_time, dep_time_utc, arr_iata, arr_terminal, arr_time, arr_time_utc, arr_actual, arr_estimated, status, delayed, stamp FROM hist
