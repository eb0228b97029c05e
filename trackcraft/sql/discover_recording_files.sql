-- Recording files recognised by suffix in any letter case.
SELECT path, CASE WHEN lower(path) LIKE '%.gpx' THEN 'GPX' ELSE 'FIT' END AS kind,
       regexp_extract(path, '[^/]*$') AS source_file, length, modification_time
FROM gpx_files WHERE lower(path) LIKE '%.gpx' OR lower(path) LIKE '%.fit'
