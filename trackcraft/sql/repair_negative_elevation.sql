-- Untimed rows dropped; null elevations from the rounded cell mean; negatives interpolated in time on the timeline.
WITH timed AS (SELECT * EXCLUDE (ele), CASE WHEN isnan(ele) THEN NULL ELSE ele END AS ele FROM gps_points WHERE time IS NOT NULL),
grid AS (SELECT CAST(round(lat * 10000) AS BIGINT) AS lat_cell, CAST(round(lon * 10000) AS BIGINT) AS lon_cell, avg(ele) AS ele_mean
  FROM timed WHERE ele IS NOT NULL AND NOT isnan(ele) GROUP BY ALL),
g1 AS (SELECT p.* EXCLUDE (ele), CASE WHEN p.ele IS NULL OR isnan(p.ele) THEN round(g.ele_mean * 100 + sign(g.ele_mean * 100) * greatest(abs(g.ele_mean * 100), 1) * 1e-12) / 100 ELSE p.ele END AS ele
  FROM timed p LEFT JOIN grid g ON g.lat_cell = CAST(round(p.lat * 10000) AS BIGINT) AND g.lon_cell = CAST(round(p.lon * 10000) AS BIGINT)), nb AS (SELECT *, CASE WHEN ele >= 0 THEN 1 ELSE 0 END AS ok, row_number() OVER (ORDER BY time, source_file, point_id) AS i FROM g1),
nv0 AS (SELECT *, CASE WHEN ok = 1 THEN ele END AS vele, CASE WHEN ok = 1 THEN epoch_us(time) / 1e6 END AS vt, CASE WHEN ok = 1 THEN i END AS vi FROM nb),
nv AS (SELECT *,
  last_value(vele IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe,
  last_value(vt IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pt,
  last_value(vi IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pi,
  first_value(vele IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ne,
  first_value(vt IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nt,
  first_value(vi IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ni
  FROM nv0 WINDOW w AS (ORDER BY i))
SELECT point_id, source, track_name, track_type, track_fid, track_seg_id, track_seg_point_id, time, lat, lon, CASE WHEN ele < 0 AND pe IS NOT NULL AND ne IS NOT NULL THEN round((CASE WHEN nt = pt THEN pe ELSE pe + (ne - pe) * (epoch_us(time) / 1e6 - pt) / (nt - pt) END) * 100) / 100 ELSE ele END AS ele, source_file
FROM nv
