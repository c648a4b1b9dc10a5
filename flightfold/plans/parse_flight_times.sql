-- Every feed time parsed value by value (DuckDB).
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY poll_id, src_pos) AS cp FROM listings) WHERE cp = 1
)
SELECT poll_id, src_pos,
       CASE WHEN regexp_full_match(replace(dep_time, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(dep_time, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS dep_time,
       CASE WHEN regexp_full_match(replace(dep_time_utc, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(dep_time_utc, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS dep_time_utc,
       CASE WHEN regexp_full_match(replace(dep_estimated, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(dep_estimated, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS dep_estimated,
       CASE WHEN regexp_full_match(replace(dep_actual, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(dep_actual, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS dep_actual,
       CASE WHEN regexp_full_match(replace(arr_time, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(arr_time, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS arr_time,
       CASE WHEN regexp_full_match(replace(arr_time_utc, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(arr_time_utc, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS arr_time_utc,
       CASE WHEN regexp_full_match(replace(arr_estimated, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(arr_estimated, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS arr_estimated,
       CASE WHEN regexp_full_match(replace(arr_actual, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(replace(arr_actual, '/', '-'), 'T', ' ') AS TIMESTAMP) END AS arr_actual
FROM l
