-- Time-ordered path of every track with at least two rows.
WITH timed AS (SELECT *, substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 1, 8) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 9, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 13, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 17, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 21, 12) AS track_uid FROM gps_points WHERE time IS NOT NULL)
SELECT track_uid, count(*) AS points, list({'lon': lon, 'lat': lat} ORDER BY time, point_id) AS path
FROM timed GROUP BY track_uid HAVING count(*) >= 2
