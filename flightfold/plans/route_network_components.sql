-- Airports grouped into connected route networks (DuckDB).
WITH RECURSIVE f AS (WITH vp AS (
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
SELECT * FROM c), e AS (
  SELECT DISTINCT home_iata AS a, far_iata AS b FROM f WHERE far_iata IS NOT NULL AND home_iata IS NOT NULL
  UNION SELECT DISTINCT far_iata, home_iata FROM f WHERE far_iata IS NOT NULL AND home_iata IS NOT NULL
), reach(node, r) AS (
  SELECT DISTINCT a, a FROM e
  UNION SELECT reach.node, e.b FROM reach JOIN e ON reach.r = e.a
), comp AS (SELECT node, min(r) AS component FROM reach GROUP BY node)
SELECT node AS iata_code, component, count(*) OVER (PARTITION BY component) AS size FROM comp
