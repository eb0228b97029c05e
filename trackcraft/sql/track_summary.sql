-- Cleaning-job summary per UUIDv5 track: repeated times dropped, haversine distance, digests.
WITH h AS (SELECT *, sha1(unhex('ad776e31cdf9549cb4efae58a7eda654') || encode(source || '::' || source_file || '::' || coalesce(CAST(track_fid AS VARCHAR), '0'))) AS h5 FROM gps_points WHERE time IS NOT NULL),
timed AS (SELECT * EXCLUDE (h5), substr(h5, 1, 8) || '-' || substr(h5, 9, 4) || '-5' || substr(h5, 14, 3) || '-' || substr('89ab89ab89ab89ab', instr('0123456789abcdef', substr(h5, 17, 1)), 1) || substr(h5, 18, 3) || '-' || substr(h5, 21, 12) AS track_uid FROM h),
l AS (SELECT *, lag(time) OVER (PARTITION BY track_uid ORDER BY time, point_id) AS ptime FROM timed),
k AS (SELECT * EXCLUDE (ptime) FROM l WHERE ptime IS NULL OR time > ptime),
kl AS (SELECT *,
         lag(time) OVER w AS pt, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
       FROM k WINDOW w AS (PARTITION BY track_uid ORDER BY time, point_id)),
kh AS (SELECT *, pow(sin((radians(lat) - radians(plat)) / 2), 2) + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2) AS hv0 FROM kl),
kept AS (SELECT * EXCLUDE (pt, plat, plon, hv0, hv), (epoch_us(time) - epoch_us(pt)) / 1e6 AS time_delta, CASE WHEN plat IS NULL THEN NULL ELSE 2 * 6371000.0 * atan2(sqrt(hv), sqrt(1 - hv)) END AS distance_m
         FROM (SELECT *, CASE WHEN hv0 > 1 THEN 1.0 WHEN hv0 < 0 THEN 0.0 ELSE hv0 END AS hv FROM kh))
SELECT track_uid, count(*) AS points, min(time) AS start_time, max(time) AS end_time,
    (epoch_us(max(time)) - epoch_us(min(time))) / 6e7 AS duration_m,
    coalesce(sum(distance_m), 0) AS distance_m,
    CASE WHEN epoch_us(max(time)) > epoch_us(min(time)) THEN coalesce(sum(distance_m), 0) / ((epoch_us(max(time)) - epoch_us(min(time))) / 1e6) * 3.6 END AS speed_kmh,
    md5(strftime(timezone('UTC', min(time)), '%Y-%m-%d %H:%M:%S.%f') || '::' || strftime(timezone('UTC', max(time)), '%Y-%m-%d %H:%M:%S.%f') || '::' || CAST(count(*) AS VARCHAR)) AS summary_digest,
    md5(string_agg(strftime(timezone('UTC', time), '%Y-%m-%d %H:%M:%S.%f'), ',' ORDER BY time)) AS content_digest
  FROM kept GROUP BY track_uid
