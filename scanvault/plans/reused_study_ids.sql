SELECT studyid, count(*) AS studies, count(DISTINCT patient_id) AS patients, min(studyinstanceuid) AS first_uid
FROM study_catalog WHERE NOT (studyid IS NULL OR studyid = '')
GROUP BY studyid HAVING count(*) >= 2
