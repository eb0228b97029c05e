-- Missing elevations take the mean of the nearest donors within 0.00005 degrees (planar).
WITH donors AS (SELECT lat, lon, ele FROM gps_points WHERE ele IS NOT NULL AND NOT isnan(ele)),
targets AS (SELECT DISTINCT lat, lon FROM gps_points WHERE ele IS NULL OR isnan(ele)),
m AS (
  SELECT t.lat, t.lon, d.ele, sqrt((d.lat - t.lat) * (d.lat - t.lat) + (d.lon - t.lon) * (d.lon - t.lon)) AS dist
  FROM targets t JOIN donors d ON abs(d.lat - t.lat) <= 0.00005 AND abs(d.lon - t.lon) <= 0.00005
), w AS (SELECT *, min(dist) OVER (PARTITION BY lat, lon) AS best FROM m WHERE dist <= 0.00005),
means AS (SELECT lat, lon, avg(ele) AS mean FROM w WHERE dist = best GROUP BY lat, lon)
SELECT p.point_id, p.source_file, p.time, p.lat, p.lon,
       CASE WHEN p.ele IS NULL OR isnan(p.ele) THEN round(x.mean * 100 + sign(x.mean * 100) * greatest(abs(x.mean * 100), 1) * 1e-12) / 100 ELSE p.ele END AS ele
FROM gps_points p LEFT JOIN means x ON x.lat = p.lat AND x.lon = p.lon
