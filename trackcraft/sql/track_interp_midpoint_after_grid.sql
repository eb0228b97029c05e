-- Rounded cell means first, then midpoints of valid neighbours per track, nearest value at the edges.
WITH timed AS (SELECT *, substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 1, 8) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 9, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 13, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 17, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 21, 12) AS track_uid FROM gps_points WHERE time IS NOT NULL), grid AS (SELECT CAST(round(lat * 10000) AS BIGINT) AS lat_cell, CAST(round(lon * 10000) AS BIGINT) AS lon_cell, avg(ele) AS ele_mean
  FROM timed WHERE ele IS NOT NULL AND NOT isnan(ele) GROUP BY ALL),
g1 AS (SELECT p.* EXCLUDE (ele), CASE WHEN p.ele IS NULL OR isnan(p.ele) THEN round(g.ele_mean * 1000 + sign(g.ele_mean * 1000) * greatest(abs(g.ele_mean * 1000), 1) * 1e-12) / 1000 ELSE p.ele END AS ele
  FROM timed p LEFT JOIN grid g ON g.lat_cell = CAST(round(p.lat * 10000) AS BIGINT) AND g.lon_cell = CAST(round(p.lon * 10000) AS BIGINT)), nb AS (SELECT *, CASE WHEN (ele IS NOT NULL AND NOT isnan(ele) AND ele >= 0) THEN 1 ELSE 0 END AS ok, row_number() OVER (PARTITION BY track_uid ORDER BY time, point_id) AS i FROM g1),
nv0 AS (SELECT *, CASE WHEN ok = 1 THEN ele END AS vele, CASE WHEN ok = 1 THEN epoch_us(time) / 1e6 END AS vt, CASE WHEN ok = 1 THEN i END AS vi FROM nb),
nv AS (SELECT *,
  last_value(vele IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe,
  last_value(vt IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pt,
  last_value(vi IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pi,
  first_value(vele IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ne,
  first_value(vt IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nt,
  first_value(vi IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ni
  FROM nv0 WINDOW w AS (PARTITION BY track_uid ORDER BY i))
SELECT track_uid, point_id, time, lat, lon,
  CASE WHEN ok = 0 THEN
    CASE WHEN pe IS NOT NULL AND ne IS NOT NULL THEN round(((pe + ne) / 2) * 1000) / 1000 WHEN pe IS NOT NULL THEN pe WHEN ne IS NOT NULL THEN ne END
  ELSE ele END AS ele
FROM nv
