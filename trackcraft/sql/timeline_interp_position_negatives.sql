-- One point per timestamp; negative elevations interpolated by row position, edges nulled.
WITH dts AS (SELECT point_id, source, track_name, track_type, track_fid, track_seg_id, track_seg_point_id, time, lat, lon, ele, source_file FROM (SELECT *, row_number() OVER (PARTITION BY time ORDER BY source_file, point_id) AS rr FROM gps_points WHERE time IS NOT NULL) WHERE rr = 1),
dn AS (SELECT * EXCLUDE (ele), CASE WHEN isnan(ele) THEN NULL ELSE ele END AS ele FROM dts), nb AS (SELECT *, CASE WHEN ele >= 0 THEN 1 ELSE 0 END AS ok, row_number() OVER (ORDER BY time, source_file, point_id) AS i FROM dn),
nv0 AS (SELECT *, CASE WHEN ok = 1 THEN ele END AS vele, CASE WHEN ok = 1 THEN epoch_us(time) / 1e6 END AS vt, CASE WHEN ok = 1 THEN i END AS vi FROM nb),
nv AS (SELECT *,
  last_value(vele IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe,
  last_value(vt IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pt,
  last_value(vi IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pi,
  first_value(vele IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ne,
  first_value(vt IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nt,
  first_value(vi IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ni
  FROM nv0 WINDOW w AS (ORDER BY i))
SELECT time, point_id, source_file, lat, lon,
  CASE WHEN ele < 0 THEN CASE WHEN pe IS NOT NULL AND ne IS NOT NULL THEN round((pe + (ne - pe) * (i - pi) / (ni - pi)) * 100) / 100 END ELSE ele END AS ele
FROM nv
