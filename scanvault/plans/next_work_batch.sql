WITH pending AS (
  SELECT s.series_id, s.seriesinstanceuid, s.seriesdescription, st.patient_id, s.studyinstanceuid, s.numberofimages
  FROM series_catalog s JOIN study_catalog st ON st.studyinstanceuid = s.studyinstanceuid
  WHERE (s.download_status IS NULL OR s.download_status = '')
    AND st.patient_id IN (SELECT patient_id FROM patient_catalog))
SELECT * FROM pending ORDER BY seriesinstanceuid NULLS LAST, series_id LIMIT 1
