WITH winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seriesinstanceuid ORDER BY logged_at DESC, event_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM transfer_log)) WHERE rn = 1),
series_now AS (
  SELECT s.* REPLACE (CASE WHEN w.seriesinstanceuid IS NOT NULL THEN w.status ELSE s.download_status END AS download_status)
  FROM series_catalog s LEFT JOIN winners w ON w.seriesinstanceuid = s.seriesinstanceuid),
progress AS (
  SELECT p.patient_id, count(*) AS total_series,
         count(*) FILTER (WHERE s.download_status = 'complete') AS series_downloaded
  FROM series_now s JOIN study_catalog st ON st.studyinstanceuid = s.studyinstanceuid
  JOIN patient_catalog p ON p.patient_id = st.patient_id
  GROUP BY p.patient_id),
c AS (SELECT patient_id, total_series, patient_id || '__seriesCount' || CAST(total_series AS VARCHAR) || '.zip' AS archive_name
      FROM progress WHERE series_downloaded = total_series)
SELECT archive_name, patient_id, total_series FROM c
WHERE '/srv/imaging/compressed/' || archive_name NOT IN (SELECT path FROM archive_files)
