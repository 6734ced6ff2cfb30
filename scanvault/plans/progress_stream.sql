WITH winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seriesinstanceuid ORDER BY logged_at DESC, event_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM transfer_log)) WHERE rn = 1),
statuses AS (
  SELECT s.series_id, s.studyinstanceuid,
         CASE WHEN w.seriesinstanceuid IS NOT NULL THEN w.status ELSE s.download_status END AS download_status
  FROM series_catalog s LEFT JOIN winners w ON w.seriesinstanceuid = s.seriesinstanceuid),
progress AS (
  SELECT p.patient_id, count(*) AS total_series,
         count(*) FILTER (WHERE s.download_status = 'complete') AS series_downloaded
  FROM statuses s JOIN study_catalog st ON st.studyinstanceuid = s.studyinstanceuid
  JOIN patient_catalog p ON p.patient_id = st.patient_id
  GROUP BY p.patient_id)
SELECT patient_id, total_series, series_downloaded, CAST(((20000 * series_downloaded + total_series) // (2 * total_series)) / 100.0 AS DECIMAL(5,2)) AS percentage_downloaded FROM progress
