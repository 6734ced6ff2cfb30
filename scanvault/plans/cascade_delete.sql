WITH ids AS (SELECT 'QAPHANTOM-01' AS patient_id),
gone_studies AS (SELECT studyinstanceuid FROM study_catalog WHERE patient_id IN (SELECT patient_id FROM ids))
SELECT 'patient' AS table_name, patient_id AS row_key FROM patient_catalog WHERE patient_id IN (SELECT patient_id FROM ids)
UNION ALL
SELECT 'study', studyinstanceuid FROM study_catalog WHERE patient_id IN (SELECT patient_id FROM ids)
UNION ALL
SELECT 'series', CAST(series_id AS VARCHAR) FROM series_catalog WHERE studyinstanceuid IN (SELECT studyinstanceuid FROM gone_studies)
