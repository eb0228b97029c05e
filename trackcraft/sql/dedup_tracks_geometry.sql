-- Tracks with equal ordered coordinate lists at five decimals keep only the smallest id.
WITH timed AS (SELECT *, substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 1, 8) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 9, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 13, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 17, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 21, 12) AS track_uid FROM gps_points WHERE time IS NOT NULL),
d AS (SELECT track_uid, md5(string_agg(printf('%.5f', round(lat * 100000) / 100000 + 0.0) || '::' || printf('%.5f', round(lon * 100000) / 100000 + 0.0), ';' ORDER BY time, point_id)) AS dg FROM timed GROUP BY track_uid)
SELECT track_uid, point_id, source, track_name, track_type, track_fid, track_seg_id, track_seg_point_id, time, lat, lon, ele, source_file
FROM timed WHERE track_uid IN (SELECT min(track_uid) FROM d GROUP BY dg)
