-- Haversine metres (R = 6371000) from the preceding row of the same track.
WITH timed AS (SELECT *, substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 1, 8) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 9, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 13, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 17, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 21, 12) AS track_uid FROM gps_points WHERE time IS NOT NULL),
l AS (
  SELECT track_uid, point_id, time, lat, lon,
         lag(lat) OVER (PARTITION BY track_uid ORDER BY time, point_id) AS plat,
         lag(lon) OVER (PARTITION BY track_uid ORDER BY time, point_id) AS plon
  FROM timed
), a0 AS (
  SELECT *, pow(sin((radians(lat) - radians(plat)) / 2), 2)
            + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2) AS a
  FROM l
), a AS (
  SELECT *, CASE WHEN a > 1 THEN 1.0 WHEN a < 0 THEN 0.0 ELSE a END AS ac FROM a0
)
SELECT track_uid, point_id, time, 2 * 6371000.0 * atan2(sqrt(ac), sqrt(1 - ac)) AS distance_m
FROM a
