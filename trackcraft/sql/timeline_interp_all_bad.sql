-- Every invalid elevation on the timeline interpolated in time; edges null.
WITH t AS (SELECT * FROM gps_points WHERE time IS NOT NULL), nb AS (SELECT *, CASE WHEN (ele IS NOT NULL AND NOT isnan(ele) AND ele >= 0) THEN 1 ELSE 0 END AS ok, row_number() OVER (ORDER BY time, source_file, point_id) AS i FROM t),
nv0 AS (SELECT *, CASE WHEN ok = 1 THEN ele END AS vele, CASE WHEN ok = 1 THEN epoch_us(time) / 1e6 END AS vt, CASE WHEN ok = 1 THEN i END AS vi FROM nb),
nv AS (SELECT *,
  last_value(vele IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe,
  last_value(vt IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pt,
  last_value(vi IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pi,
  first_value(vele IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ne,
  first_value(vt IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nt,
  first_value(vi IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ni
  FROM nv0 WINDOW w AS (ORDER BY i))
SELECT point_id, source_file, time, lat, lon,
  CASE WHEN ok = 0 THEN CASE WHEN pe IS NOT NULL AND ne IS NOT NULL THEN round((CASE WHEN nt = pt THEN pe ELSE pe + (ne - pe) * (epoch_us(time) / 1e6 - pt) / (nt - pt) END) * 100) / 100 END ELSE ele END AS ele
FROM nv
