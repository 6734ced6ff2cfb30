WITH firsts AS (SELECT patient_id, min(study_datetime) AS first_study FROM study_catalog GROUP BY 1)
SELECT sha256('change-me' || p.patient_id) AS patient_key, sha256('change-me' || s.studyinstanceuid) AS study_key,
       sha256('change-me' || s.seriesinstanceuid) AS series_key,
       CAST(CAST(st.study_datetime AS DATE) - CAST(f.first_study AS DATE) AS INTEGER) AS study_day,
       p.patient_sex, s.modality, s.bodypartexamined, s.numberofimages, s.slice_thickness, s.kvp
FROM series_catalog s JOIN study_catalog st ON st.studyinstanceuid = s.studyinstanceuid
     JOIN patient_catalog p ON p.patient_id = st.patient_id JOIN firsts f ON f.patient_id = st.patient_id
