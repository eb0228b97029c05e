-- Segments at one-hour gaps; only split tracks get 1-based suffixes.
WITH timed AS (SELECT *, substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 1, 8) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 9, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 13, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 17, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 21, 12) AS track_uid FROM gps_points WHERE time IS NOT NULL),
l AS (SELECT *, lag(time) OVER (PARTITION BY track_uid ORDER BY time, point_id) AS ptime FROM timed),
k AS (SELECT * FROM l WHERE ptime IS NULL OR time > ptime),
d AS (SELECT track_uid, point_id, time,
             coalesce((epoch_us(time) - epoch_us(lag(time) OVER (PARTITION BY track_uid ORDER BY time, point_id))) / 1e6 > 3600, false) AS is_break
      FROM k),
s AS (SELECT *, CAST(sum(CAST(is_break AS BIGINT)) OVER (PARTITION BY track_uid ORDER BY time, point_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS segment_id FROM d),
n AS (SELECT *, max(segment_id) OVER (PARTITION BY track_uid) AS nseg FROM s)
SELECT track_uid, point_id, time, segment_id,
       CASE WHEN nseg > 0 THEN track_uid || '_seg' || CAST(segment_id + 1 AS VARCHAR) ELSE track_uid END AS new_track_uid
FROM n
