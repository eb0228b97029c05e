-- Within each recorded segment, negative elevations by position interpolation, nearest value at the edges.
WITH timed AS (SELECT *, substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 1, 8) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 9, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 13, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 17, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 21, 12) AS track_uid FROM gps_points WHERE time IS NOT NULL), nb AS (SELECT *, CASE WHEN (ele IS NOT NULL AND NOT isnan(ele) AND ele >= 0) THEN 1 ELSE 0 END AS ok, row_number() OVER (PARTITION BY track_uid, track_seg_id ORDER BY time, point_id) AS i FROM timed),
nv0 AS (SELECT *, CASE WHEN ok = 1 THEN ele END AS vele, CASE WHEN ok = 1 THEN epoch_us(time) / 1e6 END AS vt, CASE WHEN ok = 1 THEN i END AS vi FROM nb),
nv AS (SELECT *,
  last_value(vele IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe,
  last_value(vt IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pt,
  last_value(vi IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pi,
  first_value(vele IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ne,
  first_value(vt IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nt,
  first_value(vi IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ni
  FROM nv0 WINDOW w AS (PARTITION BY track_uid, track_seg_id ORDER BY i))
SELECT track_uid, track_seg_id, point_id, time,
  CASE WHEN ele < 0 THEN
    CASE WHEN pe IS NOT NULL AND ne IS NOT NULL THEN round((pe + (ne - pe) * (i - pi) / (ni - pi)) * 100) / 100 WHEN pe IS NOT NULL THEN round((pe) * 100) / 100 WHEN ne IS NOT NULL THEN round((ne) * 100) / 100 END
  ELSE ele END AS ele
FROM nv
