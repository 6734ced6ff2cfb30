SELECT s.series_id, s.seriesinstanceuid, s.studyinstanceuid, st.studyid, st.patient_id,
       s.download_status, s.validation
FROM series_catalog s JOIN study_catalog st ON st.studyinstanceuid = s.studyinstanceuid JOIN patient_catalog p ON p.patient_id = st.patient_id
