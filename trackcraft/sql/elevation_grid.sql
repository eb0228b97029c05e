-- Mean elevation per cell of four decimal degrees.
WITH grid AS (SELECT CAST(round(lat * 10000) AS BIGINT) AS lat_cell, CAST(round(lon * 10000) AS BIGINT) AS lon_cell, avg(ele) AS ele_mean, count(*) AS points FROM gps_points WHERE ele IS NOT NULL AND NOT isnan(ele) GROUP BY ALL)
SELECT lat_cell, lon_cell, lat_cell / 10000.0 AS lat_grid, lon_cell / 10000.0 AS lon_grid, ele_mean, points FROM grid
