-- Scheduled block time per route, each flight once at its latest poll (DuckDB).
WITH f AS (WITH vp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY landed_at, file_name, home_iata, direction, polled_at) AS rn
    FROM polls WHERE http_status = 200) WHERE rn = 1
), l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY poll_id, src_pos) AS cp FROM listings) WHERE cp = 1
), pl AS (
  SELECT l.*, vp.home_iata, vp.direction, vp.polled_at,
         CASE WHEN vp.direction = 'departures' THEN l.arr_iata ELSE l.dep_iata END AS far_iata,
         CASE WHEN vp.direction = 'departures' THEN l.dep_time ELSE l.arr_time END AS sched_text
  FROM l JOIN vp USING (poll_id)
), g AS (
  SELECT *, coalesce(cs_airline_iata, first_value(cs_airline_iata IGNORE NULLS) OVER (
              PARTITION BY poll_id, far_iata, sched_text ORDER BY src_pos
              ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS cs_filled
  FROM pl
), k AS (
  SELECT *, coalesce(min(CASE WHEN airline_iata = cs_filled THEN src_pos END) OVER w, min(src_pos) OVER w) AS keep_pos
  FROM g WINDOW w AS (PARTITION BY poll_id, far_iata, sched_text)
), c AS (
  SELECT * FROM k WHERE src_pos = keep_pos
), obs AS (
  SELECT c.*, CASE WHEN regexp_full_match(replace(sched_text, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(sched_text, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS sched,
         CASE WHEN regexp_full_match(replace(CASE WHEN direction = 'departures' THEN dep_estimated ELSE arr_estimated END, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(CASE WHEN direction = 'departures' THEN dep_estimated ELSE arr_estimated END, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS est,
         CASE WHEN regexp_full_match(replace(CASE WHEN direction = 'departures' THEN dep_actual ELSE arr_actual END, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(CASE WHEN direction = 'departures' THEN dep_actual ELSE arr_actual END, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS act_raw,
         date_trunc('minute', timezone('Europe/London', polled_at)) AS as_of
  FROM c
)
SELECT *, CASE WHEN act_raw IS NULL AND est < as_of THEN est ELSE act_raw END AS actual FROM obs WHERE sched IS NOT NULL), r AS (
  SELECT *, row_number() OVER (PARTITION BY home_iata, direction, far_iata, sched ORDER BY polled_at DESC, poll_id DESC, src_pos) AS rn FROM f
), b AS (
  SELECT dep_iata, arr_iata, CAST(CAST(trunc((epoch(CASE WHEN regexp_full_match(replace(arr_time_utc, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(arr_time_utc, '/', '-'), 'T', ' ') AS TIMESTAMP) END) - epoch(CASE WHEN regexp_full_match(replace(dep_time_utc, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(dep_time_utc, '/', '-'), 'T', ' ') AS TIMESTAMP) END)) / 60) AS BIGINT) AS INTEGER) AS b FROM r WHERE rn = 1
)
SELECT dep_iata, arr_iata, count(b) AS flights, min(b) AS min_block, max(b) AS max_block, avg(b) AS avg_block
FROM b WHERE dep_iata IS NOT NULL AND arr_iata IS NOT NULL GROUP BY ALL
