-- Modal local-to-UTC offset per airport and side (DuckDB).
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
)
SELECT * FROM pl), o AS (
  SELECT dep_iata AS iata_code, 'dep' AS side, CAST(trunc((epoch(CASE WHEN regexp_full_match(replace(dep_time, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(dep_time, '/', '-'), 'T', ' ') AS TIMESTAMP) END) - epoch(CASE WHEN regexp_full_match(replace(dep_time_utc, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(dep_time_utc, '/', '-'), 'T', ' ') AS TIMESTAMP) END)) / 60) AS BIGINT) AS off FROM f
  UNION ALL SELECT arr_iata, 'arr', CAST(trunc((epoch(CASE WHEN regexp_full_match(replace(arr_time, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(arr_time, '/', '-'), 'T', ' ') AS TIMESTAMP) END) - epoch(CASE WHEN regexp_full_match(replace(arr_time_utc, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(arr_time_utc, '/', '-'), 'T', ' ') AS TIMESTAMP) END)) / 60) AS BIGINT) FROM f
), g AS (SELECT iata_code, side, off, count(*) AS n FROM o WHERE iata_code IS NOT NULL AND off IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY iata_code, side ORDER BY n DESC, off) AS rn, sum(n) OVER (PARTITION BY iata_code, side) AS total FROM g)
SELECT iata_code, side, total AS rows, CAST(off AS INTEGER) AS modal_offset_min, total - n AS disagreeing FROM r WHERE rn = 1
