-- Legacy departure history compacted to the newest row per key (DuckDB).
WITH hist AS (
  SELECT nullif(nullif(airline_name, 'NA'), '') AS airline_name,
         nullif(nullif(airport_name, 'NA'), '') AS airport_name,
         nullif(nullif(airline_iata, 'NA'), '') AS airline_iata,
         nullif(nullif(dep_iata, 'NA'), '') AS dep_iata,
         nullif(nullif(dep_terminal, 'NA'), '') AS dep_terminal,
         CASE WHEN regexp_full_match(replace(nullif(nullif(dep_time, 'NA'), ''), '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(nullif(nullif(dep_time, 'NA'), ''), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS dep_time,
         CASE WHEN regexp_full_match(replace(nullif(nullif(dep_actual, 'NA'), ''), '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(nullif(nullif(dep_actual, 'NA'), ''), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS dep_actual,
         CASE WHEN regexp_full_match(replace(nullif(nullif(dep_estimated, 'NA'), ''), '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(nullif(nullif(dep_estimated, 'NA'), ''), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS dep_estimated,
         nullif(nullif(arr_iata, 'NA'), '') AS arr_iata,
         nullif(nullif(status, 'NA'), '') AS status,
         CASE WHEN regexp_full_match(nullif(nullif(delayed, 'NA'), ''), '[+-]?[0-9]+') THEN TRY_CAST(nullif(nullif(delayed, 'NA'), '') AS INTEGER) END AS delayed,
         CASE WHEN regexp_full_match(replace(nullif(nullif(stamp, 'NA'), ''), '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(nullif(nullif(stamp, 'NA'), ''), '/', '-'), 'T', ' ') AS TIMESTAMP) END AS stamp,
         row_number() OVER () - 1 AS hist_pos
  FROM departure_history
), r AS (
  SELECT *, row_number() OVER (PARTITION BY dep_iata, arr_iata, dep_time, airport_name ORDER BY stamp IS NULL, stamp DESC, hist_pos) AS rn FROM hist
)
SELECT airline_name, airport_name, airline_iata, dep_iata, dep_terminal, dep_time, dep_actual, dep_estimated, arr_iata, status, delayed, stamp FROM r WHERE rn = 1
