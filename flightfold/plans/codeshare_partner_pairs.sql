-- Marketing and operating carrier pairs (DuckDB).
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
SELECT *, CASE WHEN regexp_full_match(replace(sched_text, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(sched_text, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS sched FROM g)
SELECT airline_iata AS marketing_iata, cs_filled AS operating_iata, count(*) AS listings,
       count(DISTINCT CASE WHEN sched IS NOT NULL THEN (home_iata, direction, far_iata, sched) END) AS flights
FROM f WHERE airline_iata IS NOT NULL AND cs_filled IS NOT NULL AND airline_iata <> cs_filled GROUP BY ALL
