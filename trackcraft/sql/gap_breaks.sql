-- Kept rows (repeated times dropped) with the gap to the preceding kept row and a break above one hour.
WITH timed AS (SELECT *, substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 1, 8) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 9, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 13, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 17, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 21, 12) AS track_uid FROM gps_points WHERE time IS NOT NULL),
l AS (SELECT *, lag(time) OVER (PARTITION BY track_uid ORDER BY time, point_id) AS ptime FROM timed),
k AS (SELECT * FROM l WHERE ptime IS NULL OR time > ptime),
d AS (SELECT track_uid, point_id, time,
             (epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY track_uid ORDER BY time, point_id))) / 1e6 AS time_delta
      FROM k)
SELECT track_uid, point_id, time, time_delta, coalesce(time_delta > 3600, false) AS is_break FROM d
