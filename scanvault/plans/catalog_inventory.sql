SELECT p.patient_id, p.patient_name, p.patient_sex,
       st.studyid AS Studies__studyid, st.patient_id AS Studies__patient_id, st.study_datetime AS Studies__study_datetime,
       st.studyinstanceuid AS Studies__studyinstanceuid, st.accession_number AS Studies__accession_number,
       s.series_id AS Series__series_id, s.studyid AS Series__studyid, s.seriesinstanceuid AS Series__seriesinstanceuid,
       s.series_datetime AS Series__series_datetime, s.seriesnumber AS Series__seriesnumber, s.modality AS Series__modality,
       s.institutionname AS Series__institutionname, s.institutionaldepartmentname AS Series__institutionaldepartmentname,
       s.seriesdescription AS Series__seriesdescription, s.bodypartexamined AS Series__bodypartexamined,
       s.numberofimages AS Series__numberofimages
FROM patient_catalog p
LEFT JOIN study_catalog st ON st.patient_id = p.patient_id
LEFT JOIN series_catalog s ON s.studyinstanceuid = st.studyinstanceuid
