-- Violation counts of the point table's data tests.
SELECT rule, column_name, violations, violations = 0 AS passed FROM (
SELECT 'not_null' AS rule, 'time' AS column_name, count(*) FILTER (WHERE time IS NULL) AS violations FROM gps_points
UNION ALL SELECT 'not_null', 'lat', count(*) FILTER (WHERE lat IS NULL) FROM gps_points
UNION ALL SELECT 'unique', 'point_id', (SELECT count(*) FROM (SELECT point_id FROM gps_points WHERE point_id IS NOT NULL GROUP BY point_id HAVING count(*) > 1))
UNION ALL SELECT 'non_negative', 'ele', count(*) FILTER (WHERE ele < 0) FROM gps_points
)
