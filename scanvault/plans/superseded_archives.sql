WITH parsed AS (
  SELECT path, CASE WHEN (suffix(regexp_extract(path, '[^/]*$'), '.zip') AND contains(left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4), '__seriesCount') AND regexp_full_match(string_split(left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4), '__seriesCount')[-1], '[0-9]+')) THEN left(left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4), length(left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4)) - length(string_split(left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4), '__seriesCount')[-1]) - 13) END AS patient_id,
         CASE WHEN (suffix(regexp_extract(path, '[^/]*$'), '.zip') AND contains(left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4), '__seriesCount') AND regexp_full_match(string_split(left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4), '__seriesCount')[-1], '[0-9]+')) THEN TRY_CAST(string_split(left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4), '__seriesCount')[-1] AS INTEGER) END AS count
  FROM archive_files),
p AS (SELECT * FROM parsed WHERE count IS NOT NULL),
n AS (SELECT patient_id, max(count) AS newest_count FROM p GROUP BY 1)
SELECT p.path, p.patient_id, p.count, n.newest_count FROM p JOIN n ON n.patient_id = p.patient_id
WHERE p.count < n.newest_count
