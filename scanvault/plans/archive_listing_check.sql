WITH parsed AS (
  SELECT path, CASE WHEN (suffix(regexp_extract(path, '[^/]*$'), '.zip') AND contains(left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4), '__seriesCount') AND regexp_full_match(string_split(left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4), '__seriesCount')[-1], '[0-9]+')) THEN left(left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4), length(left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4)) - length(string_split(left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4), '__seriesCount')[-1]) - 13) END AS patient_id,
         CASE WHEN (suffix(regexp_extract(path, '[^/]*$'), '.zip') AND contains(left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4), '__seriesCount') AND regexp_full_match(string_split(left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4), '__seriesCount')[-1], '[0-9]+')) THEN TRY_CAST(string_split(left(regexp_extract(path, '[^/]*$'), length(regexp_extract(path, '[^/]*$')) - 4), '__seriesCount')[-1] AS INTEGER) END AS count
  FROM archive_files)
SELECT path, patient_id, count,
       CASE WHEN count IS NULL THEN 'stray'
            WHEN patient_id NOT IN (SELECT patient_id FROM patient_catalog) THEN 'unknown_patient'
            ELSE 'archive' END AS kind
FROM parsed
