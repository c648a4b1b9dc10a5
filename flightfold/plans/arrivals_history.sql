-- Merged arrival history, newest observation per key winning, carrier rules on (DuckDB).
WITH vp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY landed_at, file_name, home_iata, direction, polled_at) AS rn
    FROM polls WHERE http_status = 200) WHERE rn = 1
), l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY poll_id, src_pos) AS cp FROM listings) WHERE cp = 1
), dl AS (
  SELECT l.*, vp.home_iata, date_trunc('minute', timezone('Europe/London', vp.polled_at)) AS as_of,
         timezone('Europe/London', vp.polled_at) AS stamp
  FROM l JOIN vp USING (poll_id) WHERE vp.direction = 'arrivals' AND (TRUE)
), g AS (
  SELECT *, coalesce(cs_airline_iata, first_value(cs_airline_iata IGNORE NULLS) OVER (
              PARTITION BY poll_id, dep_iata, arr_time ORDER BY src_pos
              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS cs_filled
  FROM dl
), k AS (
  SELECT *, coalesce(min(CASE WHEN airline_iata = cs_filled THEN src_pos END) OVER w, min(src_pos) OVER w) AS keep_pos
  FROM g WINDOW w AS (PARTITION BY poll_id, dep_iata, arr_time)
), p AS (
  SELECT poll_id, src_pos, as_of, stamp, airline_iata, dep_iata, arr_iata, arr_terminal, status, delayed,
         CASE WHEN regexp_full_match(replace(dep_time, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(dep_time, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS dep_time,
         CASE WHEN regexp_full_match(replace(dep_time_utc, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(dep_time_utc, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS dep_time_utc,
         CASE WHEN regexp_full_match(replace(arr_time, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(arr_time, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS arr_time,
         CASE WHEN regexp_full_match(replace(arr_time_utc, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(arr_time_utc, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS arr_time_utc,
         CASE WHEN regexp_full_match(replace(arr_actual, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(arr_actual, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS arr_actual,
         CASE WHEN regexp_full_match(replace(arr_estimated, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(arr_estimated, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS arr_estimated
  FROM k WHERE src_pos = keep_pos
), al AS (
  SELECT iata_code, name FROM (
    SELECT *, row_number() OVER (PARTITION BY iata_code ORDER BY dim_pos) AS rn FROM airlines) WHERE rn = 1
), new_rows AS (
  SELECT p.poll_id, p.src_pos, al.name AS airline_name, ap.name AS airport_name, p.airline_iata, p.dep_iata, p.dep_time, p.dep_time_utc, p.arr_iata, p.arr_terminal, p.arr_time, p.arr_time_utc, CASE WHEN p.arr_actual IS NULL AND p.arr_estimated < p.as_of THEN p.arr_estimated ELSE p.arr_actual END AS arr_actual, p.arr_estimated, p.status, p.delayed, p.stamp
  FROM p
  LEFT JOIN airports ap ON p.dep_iata IS NOT DISTINCT FROM ap.iata_code
  LEFT JOIN al ON p.airline_iata = al.iata_code
  WHERE p.arr_time <= p.as_of AND p.airline_iata IS NOT NULL
), hist AS (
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
), u AS (
  SELECT airline_name, airport_name, airline_iata, dep_iata, dep_time, dep_time_utc, arr_iata, arr_terminal, arr_time, arr_time_utc, arr_actual, arr_estimated, status, delayed, stamp, 1 AS origin, poll_id, src_pos, NULL::BIGINT AS hist_pos FROM new_rows
  UNION ALL
  SELECT airline_name, airport_name, airline_iata, dep_iata, dep_time, dep_time_utc, arr_iata, arr_terminal, arr_time, arr_time_utc, arr_actual, arr_estimated, status, delayed, stamp, 0 AS origin, NULL::BIGINT AS poll_id, NULL::INTEGER AS src_pos, hist_pos FROM hist WHERE TRUE
), r AS (
  SELECT *, row_number() OVER (PARTITION BY arr_iata, dep_iata, arr_time, dep_time, airport_name
                               ORDER BY stamp IS NULL, stamp DESC, origin DESC, poll_id DESC, src_pos, hist_pos) AS rn
  FROM u
), merged AS (
  SELECT CASE WHEN airline_name IS NULL THEN 'EasyJet'
            WHEN airline_name IN ('Japan Airlines', 'American Airlines', 'Qatar Airways') THEN 'British Airways'
            WHEN airline_name = 'Loganair' THEN 'Blue Islands' ELSE airline_name END AS airline_name, airport_name, airline_iata, dep_iata, dep_time, dep_time_utc, arr_iata, arr_terminal, arr_time, arr_time_utc, arr_actual, arr_estimated, status, delayed, stamp FROM r WHERE rn = 1
)
SELECT airline_name, airport_name, airline_iata, dep_iata, dep_time, dep_time_utc, arr_iata, arr_terminal, arr_time, arr_time_utc, arr_actual, arr_estimated, status, delayed, stamp FROM merged
