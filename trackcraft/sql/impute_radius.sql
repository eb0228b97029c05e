-- Missing elevations of timed rows take the mean of all recorded elevations within 5 m (chord on the WGS84 ellipsoid).
WITH donors AS (SELECT lat, lon, ele, (6378137.0 / sqrt(1 - 0.0066943799901413165 * pow(sin(radians(lat)), 2))) AS nn_d,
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
FROM gps_points p LEFT JOIN means x ON x.lat = p.lat AND x.lon = p.lon
