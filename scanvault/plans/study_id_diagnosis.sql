WITH rows AS (
  SELECT DISTINCT seq, patient_id, studyinstanceuid, study_date, study_time, studyid, accession_number
  FROM study_feed
  WHERE status IN (65280, 65281) AND NOT (studyid IS NULL OR studyid = '') AND NOT (patient_id IS NULL OR patient_id = '') AND NOT (studyinstanceuid IS NULL OR studyinstanceuid = '')
    AND patient_id IN (SELECT patient_id FROM patient_catalog))
SELECT studyid AS StudyID, count(*) AS Count FROM rows WHERE studyid IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1
