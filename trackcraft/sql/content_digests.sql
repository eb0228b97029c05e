-- MD5 of each track's sorted times as UTC text with microseconds, joined by ';'.
WITH timed AS (SELECT *, substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 1, 8) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 9, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 13, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 17, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 21, 12) AS track_uid FROM gps_points WHERE time IS NOT NULL)
SELECT track_uid, count(*) AS points,
       md5(string_agg(strftime(timezone('UTC', time), '%Y-%m-%d %H:%M:%S.%f'), ';' ORDER BY time)) AS content_digest
FROM timed GROUP BY track_uid
