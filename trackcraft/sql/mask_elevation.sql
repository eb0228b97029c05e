-- Elevations outside [0, 4000] and NaN become null.
SELECT point_id, source_file, time, lat, lon,
       CASE WHEN ele >= 0 AND ele <= 4000 AND NOT isnan(ele) THEN ele END AS ele
FROM gps_points
