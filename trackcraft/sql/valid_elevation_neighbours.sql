-- Nearest earlier and later non-negative elevation in the track, excluding the row itself.
WITH timed AS (SELECT *, substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 1, 8) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 9, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 13, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 17, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 21, 12) AS track_uid FROM gps_points WHERE time IS NOT NULL),
v AS (SELECT *, CASE WHEN ele IS NOT NULL AND NOT isnan(ele) AND ele >= 0 THEN ele END AS vele,
                CASE WHEN ele IS NOT NULL AND NOT isnan(ele) AND ele >= 0 THEN time END AS vtime FROM timed)
SELECT track_uid, point_id, time, ele,
  last_value(vele IGNORE NULLS) OVER (PARTITION BY track_uid ORDER BY time, point_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_ele,
  last_value(vtime IGNORE NULLS) OVER (PARTITION BY track_uid ORDER BY time, point_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_time,
  first_value(vele IGNORE NULLS) OVER (PARTITION BY track_uid ORDER BY time, point_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ele,
  first_value(vtime IGNORE NULLS) OVER (PARTITION BY track_uid ORDER BY time, point_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_time
FROM v
