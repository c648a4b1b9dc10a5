-- Due departure flights per poll, enriched with far airport and airline names (DuckDB).
WITH vp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY landed_at, file_name, home_iata, direction, polled_at) AS rn
    FROM polls WHERE http_status = 200) WHERE rn = 1
), l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY poll_id, src_pos) AS cp FROM listings) WHERE cp = 1
), dl AS (
  SELECT l.*, vp.home_iata, date_trunc('minute', timezone('Europe/London', vp.polled_at)) AS as_of,
         timezone('Europe/London', vp.polled_at) AS stamp
  FROM l JOIN vp USING (poll_id) WHERE vp.direction = 'departures'
), g AS (
  SELECT *, coalesce(cs_airline_iata, first_value(cs_airline_iata IGNORE NULLS) OVER (
              PARTITION BY poll_id, arr_iata, dep_time ORDER BY src_pos
              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS cs_filled
  FROM dl
), k AS (
  SELECT *, coalesce(min(CASE WHEN airline_iata = cs_filled THEN src_pos END) OVER w, min(src_pos) OVER w) AS keep_pos
  FROM g WINDOW w AS (PARTITION BY poll_id, arr_iata, dep_time)
), p AS (
  SELECT *,
    CASE WHEN regexp_full_match(replace(dep_time, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
         THEN TRY_CAST(replace(replace(dep_time, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS t_sched,
    CASE WHEN regexp_full_match(replace(dep_actual, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
         THEN TRY_CAST(replace(replace(dep_actual, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS t_act,
    CASE WHEN regexp_full_match(replace(dep_estimated, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
         THEN TRY_CAST(replace(replace(dep_estimated, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS t_est
  FROM k WHERE src_pos = keep_pos
), due AS (
  SELECT * FROM p WHERE t_sched <= as_of AND airline_iata IS NOT NULL
), al AS (
  SELECT iata_code, name FROM (
    SELECT *, row_number() OVER (PARTITION BY iata_code ORDER BY dim_pos) AS rn FROM airlines) WHERE rn = 1
)
SELECT due.poll_id, due.src_pos, al.name AS airline_name, ap.name AS airport_name, due.airline_iata, due.dep_iata,
       due.dep_terminal, due.t_sched AS dep_time,
       CASE WHEN t_act IS NULL AND t_est < as_of THEN t_est ELSE t_act END AS dep_actual,
       due.t_est AS dep_estimated, due.arr_iata, due.status, due.delayed, due.stamp
FROM due
LEFT JOIN airports ap ON due.arr_iata IS NOT DISTINCT FROM ap.iata_code
LEFT JOIN al ON due.airline_iata = al.iata_code
