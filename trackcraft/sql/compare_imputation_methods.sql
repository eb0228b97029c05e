-- Rows, missing elevations before and after, and filled counts for the grid, radius and nearest fills.
WITH c AS (
SELECT 'grid' AS method, count(*) AS rows,
       (SELECT count(*) FROM gps_points WHERE ele IS NULL OR isnan(ele)) AS null_before,
       count(*) FILTER (WHERE ele IS NULL) AS null_after
FROM (WITH grid AS (SELECT CAST(round(lat * 10000) AS BIGINT) AS lat_cell, CAST(round(lon * 10000) AS BIGINT) AS lon_cell, avg(ele) AS ele_mean, count(*) AS points FROM gps_points WHERE ele IS NOT NULL AND NOT isnan(ele) GROUP BY ALL)
SELECT p.point_id, p.source_file, p.time, p.lat, p.lon,
       CASE WHEN p.ele IS NULL OR isnan(p.ele) THEN round(g.ele_mean * 100 + sign(g.ele_mean * 100) * greatest(abs(g.ele_mean * 100), 1) * 1e-12) / 100 ELSE p.ele END AS ele
FROM gps_points p LEFT JOIN grid g
  ON g.lat_cell = CAST(round(p.lat * 10000) AS BIGINT) AND g.lon_cell = CAST(round(p.lon * 10000) AS BIGINT)) AS grid_out
UNION ALL
SELECT 'radius' AS method, count(*) AS rows,
       (SELECT count(*) FROM gps_points WHERE ele IS NULL OR isnan(ele)) AS null_before,
       count(*) FILTER (WHERE ele IS NULL) AS null_after
FROM (WITH donors AS (SELECT lat, lon, ele, (6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(lat)), 2))) AS nn_d,
  (6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(lat)), 2))) * cos(radians(lat)) * cos(radians(lon)) AS x_d,
  (6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(lat)), 2))) * cos(radians(lat)) * sin(radians(lon)) AS y_d,
  (6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(lat)), 2))) * (1 - 0.0066943799901413165) * sin(radians(lat)) AS z_d FROM gps_points WHERE ele IS NOT NULL AND NOT isnan(ele)),
targets AS (SELECT lat, lon, (6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(lat)), 2))) AS nn_t,
  (6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(lat)), 2))) * cos(radians(lat)) * cos(radians(lon)) AS x_t,
  (6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(lat)), 2))) * cos(radians(lat)) * sin(radians(lon)) AS y_t,
  (6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(lat)), 2))) * (1 - 0.0066943799901413165) * sin(radians(lat)) AS z_t FROM (SELECT DISTINCT lat, lon FROM gps_points WHERE (ele IS NULL OR isnan(ele)) AND time IS NOT NULL)),
m AS (SELECT t.lat, t.lon, d.ele FROM targets t JOIN donors d
      ON abs(d.x_d - t.x_t) <= 5 AND abs(d.y_d - t.y_t) <= 5 AND abs(d.z_d - t.z_t) <= 5
      WHERE pow(d.x_d - t.x_t, 2) + pow(d.y_d - t.y_t, 2) + pow(d.z_d - t.z_t, 2) <= 25),
means AS (SELECT lat, lon, avg(ele) AS mean FROM m GROUP BY lat, lon)
SELECT p.point_id, p.source_file, p.time, p.lat, p.lon,
       CASE WHEN (p.ele IS NULL OR isnan(p.ele)) THEN CASE WHEN p.time IS NOT NULL THEN round(x.mean * 100 + sign(x.mean * 100) * greatest(abs(x.mean * 100), 1) * 1e-12) / 100 END ELSE p.ele END AS ele
FROM gps_points p LEFT JOIN means x ON x.lat = p.lat AND x.lon = p.lon) AS radius_out
UNION ALL
SELECT 'nearest' AS method, count(*) AS rows,
       (SELECT count(*) FROM gps_points WHERE ele IS NULL OR isnan(ele)) AS null_before,
       count(*) FILTER (WHERE ele IS NULL) AS null_after
FROM (WITH donors AS (SELECT lat, lon, ele FROM gps_points WHERE ele IS NOT NULL AND NOT isnan(ele)),
targets AS (SELECT DISTINCT lat, lon FROM gps_points WHERE ele IS NULL OR isnan(ele)),
m AS (
  SELECT t.lat, t.lon, d.ele, sqrt((d.lat - t.lat) * (d.lat - t.lat) + (d.lon - t.lon) * (d.lon - t.lon)) AS dist
  FROM targets t JOIN donors d ON abs(d.lat - t.lat) <= 0.00005 AND abs(d.lon - t.lon) <= 0.00005
), w AS (SELECT *, min(dist) OVER (PARTITION BY lat, lon) AS best FROM m WHERE dist <= 0.00005),
means AS (SELECT lat, lon, avg(ele) AS mean FROM w WHERE dist = best GROUP BY lat, lon)
SELECT p.point_id, p.source_file, p.time, p.lat, p.lon,
       CASE WHEN p.ele IS NULL OR isnan(p.ele) THEN round(x.mean * 100 + sign(x.mean * 100) * greatest(abs(x.mean * 100), 1) * 1e-12) / 100 ELSE p.ele END AS ele
FROM gps_points p LEFT JOIN means x ON x.lat = p.lat AND x.lon = p.lon) AS nearest_out
)
SELECT method, rows, null_before, null_after, null_before - null_after AS filled,
       round(100.0 * null_after / rows * 100) / 100 AS pct_null_after
FROM c
