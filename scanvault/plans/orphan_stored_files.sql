WITH u AS (
  SELECT seriesinstanceuid, bool_or(coalesce(download_status = 'complete', false)) AS any_complete
  FROM series_catalog WHERE seriesinstanceuid IS NOT NULL GROUP BY 1)
SELECT f.path, f.seriesinstanceuid,
       CASE WHEN u.seriesinstanceuid IS NULL THEN 'unknown_series' ELSE 'not_complete' END AS reason
FROM stored_files f LEFT JOIN u ON u.seriesinstanceuid = f.seriesinstanceuid
WHERE f.error IS NULL AND (u.seriesinstanceuid IS NULL OR NOT u.any_complete)
