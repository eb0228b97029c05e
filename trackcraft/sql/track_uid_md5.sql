-- One row per (source, source_file, track_name, track_fid) with its MD5 track id and row count.
SELECT source, source_file, track_name, track_fid,
       substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 1, 8) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 9, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 13, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 17, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 21, 12) AS track_uid,
       count(*) AS rows
FROM gps_points
GROUP BY source, source_file, track_name, track_fid
