SELECT p.patient_id, count(*) AS total_series,
       count(*) FILTER (WHERE s.download_status IS NULL OR s.download_status = '') AS pending,
       count(*) FILTER (WHERE s.download_status = 'in_progress') AS in_progress,
       count(*) FILTER (WHERE s.download_status NOT IN ('', 'in_progress', 'complete')) AS other
FROM series_catalog s JOIN study_catalog st ON st.studyinstanceuid = s.studyinstanceuid JOIN patient_catalog p ON p.patient_id = st.patient_id
GROUP BY p.patient_id
HAVING count(*) FILTER (WHERE s.download_status = 'complete') < count(*)
