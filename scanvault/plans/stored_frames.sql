WITH frames AS (
  SELECT parts[1] AS patient_id, parts[2] AS series_name, count(*) AS files,
         sum(CASE WHEN error IS NULL AND numberofframes IS NOT NULL THEN numberofframes ELSE 1 END) AS stored
  FROM (SELECT string_split(substr(path, 24), '/') AS parts, error, numberofframes
        FROM stored_files WHERE starts_with(path, '/srv/imaging/downloads/') AND suffix(path, '.dcm'))
  WHERE len(parts) = 3
  GROUP BY 1, 2)
SELECT patient_id, series_name, files, stored FROM frames
