-- Each track keeps its first row and every row later than the preceding one.
WITH timed AS (SELECT *, substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 1, 8) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 9, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 13, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 17, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 21, 12) AS track_uid FROM gps_points WHERE time IS NOT NULL),
l AS (SELECT *, lag(time) OVER (PARTITION BY track_uid ORDER BY time, point_id) AS ptime FROM timed)
SELECT track_uid, point_id, source, track_name, track_type, track_fid, track_seg_id, track_seg_point_id,
       time, lat, lon, ele, source_file
FROM l WHERE ptime IS NULL OR time > ptime
