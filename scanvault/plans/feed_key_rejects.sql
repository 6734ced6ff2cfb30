WITH p AS (SELECT DISTINCT seq, patient_id FROM patient_feed WHERE status IN (65280, 65281)),
s AS (SELECT DISTINCT seq, studyid, patient_id, studyinstanceuid FROM study_feed WHERE status IN (65280, 65281)),
r AS (SELECT DISTINCT seq, seriesinstanceuid FROM series_feed WHERE status IN (65280, 65281))
SELECT 'patient' AS level, seq, 'patient_id' AS missing FROM p WHERE (patient_id IS NULL OR patient_id = '')
UNION ALL
SELECT 'study', seq, concat_ws(',', CASE WHEN (studyid IS NULL OR studyid = '') THEN 'studyid' END,
                               CASE WHEN (patient_id IS NULL OR patient_id = '') THEN 'patient_id' END,
                               CASE WHEN (studyinstanceuid IS NULL OR studyinstanceuid = '') THEN 'studyinstanceuid' END)
FROM s WHERE (studyid IS NULL OR studyid = '') OR (patient_id IS NULL OR patient_id = '') OR (studyinstanceuid IS NULL OR studyinstanceuid = '')
UNION ALL
SELECT 'series', seq, 'seriesinstanceuid' FROM r WHERE (seriesinstanceuid IS NULL OR seriesinstanceuid = '')
