-- Feed time texts that fail to parse, per column (DuckDB).
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY poll_id, src_pos) AS cp FROM listings) WHERE cp = 1
), u AS (
  UNPIVOT (SELECT dep_time, dep_time_utc, dep_estimated, dep_actual, arr_time, arr_time_utc, arr_estimated, arr_actual FROM l)
  ON dep_time, dep_time_utc, dep_estimated, dep_actual, arr_time, arr_time_utc, arr_estimated, arr_actual
  INTO NAME column_name VALUE text
), b AS (
  SELECT column_name, text, CASE WHEN regexp_full_match(replace(text, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(text, '/', '-'), 'T', ' ') AS TIMESTAMP) END IS NULL AS bad FROM u
)
SELECT column_name, count(*) AS present, count(*) FILTER (WHERE bad) AS rejected,
       coalesce(list_slice(list_sort(list(DISTINCT text) FILTER (WHERE bad)), 1, 5), []::VARCHAR[]) AS examples
FROM b GROUP BY column_name
