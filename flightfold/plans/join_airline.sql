-- Physical flights with a carrier code and the airline's first lookup row (DuckDB).
WITH vp AS (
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
), al AS (
  SELECT iata_code, name, icao_code FROM (
    SELECT *, row_number() OVER (PARTITION BY iata_code ORDER BY dim_pos) AS rn FROM airlines) WHERE rn = 1
)
SELECT c.poll_id, c.src_pos, c.airline_iata, al.name AS airline_name, al.icao_code AS airline_icao
FROM c LEFT JOIN al ON c.airline_iata = al.iata_code WHERE c.airline_iata IS NOT NULL
