-- The cleaning job: repeated times, duplicate and contained tracks removed; fixed and adaptive breaks; segment ids.
WITH h AS (SELECT *, sha1(unhex('ad776e31cdf9549cb4efae58a7eda654') || encode(source || '::' || source_file || '::' || coalesce(CAST(track_fid AS VARCHAR), '0'))) AS h5 FROM gps_points WHERE time IS NOT NULL),
timed AS (SELECT * EXCLUDE (h5), substr(h5, 1, 8) || '-' || substr(h5, 9, 4) || '-5' || substr(h5, 14, 3) || '-' || substr('89ab89ab89ab89ab', instr('0123456789abcdef', substr(h5, 17, 1)), 1) || substr(h5, 18, 3) || '-' || substr(h5, 21, 12) AS track_uid FROM h),
l AS (SELECT *, lag(time) OVER (PARTITION BY track_uid ORDER BY time, point_id) AS ptime FROM timed),
k AS (SELECT * EXCLUDE (ptime) FROM l WHERE ptime IS NULL OR time > ptime),
kl AS (SELECT *,
         lag(time) OVER w AS pt, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
       FROM k WINDOW w AS (PARTITION BY track_uid ORDER BY time, point_id)),
kh AS (SELECT *, pow(sin((radians(lat) - radians(plat)) / 2), 2) + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2) AS hv0 FROM kl),
kept AS (SELECT * EXCLUDE (pt, plat, plon, hv0, hv), (epoch_us(time) - epoch_us(pt)) / 1e6 AS time_delta, CASE WHEN plat IS NULL THEN NULL ELSE 2 * 6371000.0 * atan2(sqrt(hv), sqrt(1 - hv)) END AS distance_m
         FROM (SELECT *, CASE WHEN hv0 > 1 THEN 1.0 WHEN hv0 < 0 THEN 0.0 ELSE hv0 END AS hv FROM kh)),
dig AS (SELECT track_uid, md5(string_agg(strftime(timezone('UTC', time), '%Y-%m-%d %H:%M:%S.%f'), ',' ORDER BY time)) AS dg FROM kept GROUP BY track_uid),
d1 AS (SELECT * FROM kept WHERE track_uid IN (SELECT min(track_uid) FROM dig GROUP BY dg)),
b AS (SELECT track_uid, min(time) AS s, max(time) AS e, count(*) AS n FROM d1 GROUP BY track_uid),
pairs AS (SELECT DISTINCT c.track_uid AS subtrack_uid FROM b c JOIN b p ON c.track_uid <> p.track_uid AND p.s <= c.s AND c.e <= p.e
          WHERE (p.e - p.s) > (c.e - c.s) OR ((p.e - p.s) = (c.e - c.s) AND p.n > c.n)
             OR (p.s = c.s AND p.e = c.e AND p.n = c.n AND p.track_uid > c.track_uid)),
d2 AS (SELECT * FROM d1 WHERE track_uid NOT IN (SELECT subtrack_uid FROM pairs)),
st AS (SELECT track_uid, count(*) AS total_points,
    avg(time_delta) AS time_mean_sec, quantile_cont(time_delta, 0.5) AS time_median_sec, max(time_delta) AS time_max_sec,
    coalesce(stddev_samp(time_delta), 0) AS time_std_sec, quantile_cont(time_delta, 0.95) AS time_p95_sec,
    avg(distance_m) AS dist_mean_m, quantile_cont(distance_m, 0.5) AS dist_median_m, max(distance_m) AS dist_max_m,
    quantile_cont(distance_m, 0.95) AS dist_p95_m
  FROM d2 WHERE time_delta > 0 GROUP BY track_uid),
lg AS (SELECT track_uid, point_id, time, time_delta FROM (
    SELECT *, row_number() OVER (PARTITION BY track_uid ORDER BY time_delta DESC, time) AS r FROM d2 WHERE time_delta IS NOT NULL
  ) WHERE r = 1),
cand AS (SELECT lg.track_uid, lg.time AS gtime FROM lg JOIN st USING (track_uid) WHERE st.time_max_sec > 1000 * st.time_median_sec),
br AS (SELECT d2.*, coalesce(d2.time_delta > 3600, false) OR coalesce(d2.time = cand.gtime, false) AS is_break
       FROM d2 LEFT JOIN cand USING (track_uid)),
seg AS (SELECT *, CAST(sum(CAST(is_break AS BIGINT)) OVER (PARTITION BY track_uid ORDER BY time, point_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS segment_id FROM br)
SELECT point_id, source, track_name, track_type, track_fid, track_seg_id, track_seg_point_id, time, lat, lon, ele, source_file,
       track_uid || '_seg' || CAST(segment_id AS VARCHAR) AS track_uid,
       CASE WHEN time_delta IS NULL OR is_break THEN NULL ELSE time_delta END AS time_delta,
       CASE WHEN time_delta IS NULL OR is_break THEN 0.0 ELSE distance_m END AS distance_meters,
       is_break, segment_id
FROM seg
