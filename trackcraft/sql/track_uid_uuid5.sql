-- One row per (source, source_file, track_fid) with its UUIDv5 track id and row count.
WITH g AS (SELECT source, source_file, track_fid, count(*) AS rows, sha1(unhex('ad776e31cdf9549cb4efae58a7eda654') || encode(source || '::' || source_file || '::' || coalesce(CAST(track_fid AS VARCHAR), '0'))) AS h5 FROM gps_points GROUP BY source, source_file, track_fid)
SELECT source, source_file, track_fid, substr(h5, 1, 8) || '-' || substr(h5, 9, 4) || '-5' || substr(h5, 14, 3) || '-' || substr('89ab89ab89ab89ab', instr('0123456789abcdef', substr(h5, 17, 1)), 1) || substr(h5, 18, 3) || '-' || substr(h5, 21, 12) AS track_uid, rows FROM g
