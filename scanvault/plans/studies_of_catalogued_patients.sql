SELECT DISTINCT seq, patient_id, studyinstanceuid, studyid
FROM study_feed
WHERE status IN (65280, 65281) AND patient_id IN (SELECT patient_id FROM patient_catalog)
