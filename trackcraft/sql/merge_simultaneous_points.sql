-- One row per timestamp: mean position and mean of whole-metre elevations.
SELECT time, avg(lat) AS lat, avg(lon) AS lon,
       avg(CASE WHEN ele IS NOT NULL AND NOT isnan(ele) THEN round(ele) END) AS ele, count(*) AS points
FROM gps_points WHERE time IS NOT NULL GROUP BY time
