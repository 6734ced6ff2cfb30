WITH progress AS (
  SELECT p.patient_id, count(*) AS total_series,
         count(*) FILTER (WHERE s.download_status = 'complete') AS series_downloaded
  FROM series_catalog s JOIN study_catalog st ON st.studyinstanceuid = s.studyinstanceuid JOIN patient_catalog p ON p.patient_id = st.patient_id
  GROUP BY p.patient_id)
SELECT patient_id, total_series FROM progress WHERE series_downloaded = total_series
