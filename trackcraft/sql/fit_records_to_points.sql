-- Positioned FIT records as point rows.
SELECT point_id, 'FIT' AS source, CAST(NULL AS VARCHAR) AS track_name, CAST(NULL AS VARCHAR) AS track_type,
       CAST(NULL AS INTEGER) AS track_fid, CAST(NULL AS INTEGER) AS track_seg_id, CAST(NULL AS INTEGER) AS track_seg_point_id,
       timestamp AS time, position_lat * 180.0 / 2147483648.0 AS lat, position_long * 180.0 / 2147483648.0 AS lon,
       coalesce(enhanced_altitude, altitude) AS ele, source_file
FROM fit_records WHERE position_lat IS NOT NULL AND position_long IS NOT NULL
