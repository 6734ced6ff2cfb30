WITH expected AS (
  SELECT p.patient_id, coalesce(s.seriesdescription, 'Unknown_Series') AS series_name,
         sum(s.numberofimages) AS expected
  FROM series_catalog s JOIN study_catalog st ON st.studyinstanceuid = s.studyinstanceuid JOIN patient_catalog p ON p.patient_id = st.patient_id
  WHERE s.download_status = 'complete' AND (s.validation IS NULL OR s.validation = '')
  GROUP BY 1, 2)
SELECT * FROM expected
