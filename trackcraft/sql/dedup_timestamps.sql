-- One row per timestamp: the smallest source_file, then point_id.
SELECT point_id, source, track_name, track_type, track_fid, track_seg_id, track_seg_point_id, time, lat, lon, ele, source_file
FROM (SELECT *, row_number() OVER (PARTITION BY time ORDER BY source_file, point_id) AS r FROM gps_points WHERE time IS NOT NULL)
WHERE r = 1
