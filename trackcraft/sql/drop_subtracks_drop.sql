-- Timed rows of every track that is not a subtrack (drop rule).
WITH timed AS (SELECT *, substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 1, 8) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 9, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 13, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 17, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 21, 12) AS track_uid FROM gps_points WHERE time IS NOT NULL), b AS (SELECT track_uid, min(time) AS s, max(time) AS e, count(*) AS n FROM timed GROUP BY track_uid),
pairs AS (SELECT DISTINCT c.track_uid AS subtrack_uid, p.track_uid AS parent_track_uid
FROM b c JOIN b p ON c.track_uid <> p.track_uid AND p.s <= c.s AND c.e <= p.e
)
SELECT track_uid, point_id, source, track_name, track_type, track_fid, track_seg_id, track_seg_point_id,
       time, lat, lon, ele, source_file
FROM timed WHERE track_uid NOT IN (SELECT subtrack_uid FROM pairs)
