-- Leading invalid elevations take the first valid value, trailing ones the last.
WITH timed AS (SELECT *, substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 1, 8) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 9, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 13, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 17, 4) || '-' || substr(md5(source || '::' || source_file || '::' || coalesce(track_name, '') || '::' || coalesce(CAST(track_fid AS VARCHAR), '0')), 21, 12) AS track_uid FROM gps_points WHERE time IS NOT NULL), nb AS (SELECT *, CASE WHEN ele IS NOT NULL AND NOT isnan(ele) AND ele >= 0 THEN 1 ELSE 0 END AS ok,
  row_number() OVER (PARTITION BY track_uid ORDER BY time, point_id) AS i FROM timed),
v AS (SELECT *, CASE WHEN ok = 1 THEN ele END AS vele, CASE WHEN ok = 1 THEN epoch_us(time) / 1e6 END AS vt, CASE WHEN ok = 1 THEN i END AS vi FROM nb),
w AS (SELECT *,
  last_value(vele IGNORE NULLS) OVER (PARTITION BY track_uid ORDER BY time, point_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe,
  last_value(vt IGNORE NULLS) OVER (PARTITION BY track_uid ORDER BY time, point_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pt,
  last_value(vi IGNORE NULLS) OVER (PARTITION BY track_uid ORDER BY time, point_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pi,
  first_value(vele IGNORE NULLS) OVER (PARTITION BY track_uid ORDER BY time, point_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ne,
  first_value(vt IGNORE NULLS) OVER (PARTITION BY track_uid ORDER BY time, point_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nt,
  first_value(vi IGNORE NULLS) OVER (PARTITION BY track_uid ORDER BY time, point_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ni
  FROM v)
SELECT track_uid, point_id, time,
  CASE WHEN ok = 0 AND pe IS NULL AND ne IS NOT NULL THEN ne
       WHEN ok = 0 AND ne IS NULL AND pe IS NOT NULL THEN pe ELSE ele END AS ele
FROM w
