-- Containment pairs; full ties in bounds and points are broken by the greater id.
WITH timed AS (SELECT *, substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 1, 8) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 9, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 13, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 17, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 21, 12) AS track_uid FROM gps_points WHERE time IS NOT NULL), b AS (SELECT track_uid, min(time) AS s, max(time) AS e, count(*) AS n FROM timed GROUP BY track_uid)
SELECT DISTINCT c.track_uid AS subtrack_uid, p.track_uid AS parent_track_uid
FROM b c JOIN b p ON c.track_uid <> p.track_uid AND p.s <= c.s AND c.e <= p.e
WHERE (p.e - p.s) > (c.e - c.s) OR ((p.e - p.s) = (c.e - c.s) AND p.n > c.n)
   OR (p.s = c.s AND p.e = c.e AND p.n = c.n AND p.track_uid > c.track_uid)
