WITH progress AS (
  SELECT p.patient_id, count(*) AS total_series,
         count(*) FILTER (WHERE s.download_status = 'complete') AS series_downloaded
  FROM series_catalog s JOIN study_catalog st ON st.studyinstanceuid = s.studyinstanceuid JOIN patient_catalog p ON p.patient_id = st.patient_id
  GROUP BY p.patient_id),
c AS (SELECT patient_id, total_series, patient_id || '__seriesCount' || CAST(total_series AS VARCHAR) || '.zip' AS archive_name
      FROM progress WHERE series_downloaded = total_series)
SELECT patient_id, total_series, archive_name FROM c
WHERE '/srv/imaging/compressed/' || archive_name NOT IN (SELECT path FROM archive_files)
