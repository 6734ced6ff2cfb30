SELECT DISTINCT * FROM (
SELECT 'patient' AS table_name, patient_id AS row_key, 'duplicate_key' AS rule FROM patient_catalog
  WHERE patient_id IN (SELECT patient_id FROM patient_catalog GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'study', studyinstanceuid, 'duplicate_key' FROM study_catalog
  WHERE studyinstanceuid IN (SELECT studyinstanceuid FROM study_catalog GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'series', CAST(series_id AS VARCHAR), 'duplicate_key' FROM series_catalog
  WHERE series_id IN (SELECT series_id FROM series_catalog GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'study', studyinstanceuid, 'duplicate_studyid' FROM study_catalog
  WHERE studyid IN (SELECT studyid FROM study_catalog WHERE studyid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'series', CAST(series_id AS VARCHAR), 'duplicate_series_uid' FROM series_catalog
  WHERE seriesinstanceuid IN (SELECT seriesinstanceuid FROM series_catalog WHERE seriesinstanceuid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'study', studyinstanceuid, 'orphan_patient' FROM study_catalog
  WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patient_catalog WHERE patient_id IS NOT NULL)
UNION ALL
SELECT 'series', CAST(series_id AS VARCHAR), 'orphan_study' FROM series_catalog
  WHERE studyinstanceuid IS NOT NULL AND studyinstanceuid NOT IN (SELECT studyinstanceuid FROM study_catalog WHERE studyinstanceuid IS NOT NULL)
UNION ALL
SELECT 'study', studyinstanceuid, 'too_long' FROM study_catalog
  WHERE length(studyid) > 64 OR length(patient_id) > 64 OR length(studyinstanceuid) > 64 OR length(accession_number) > 64
UNION ALL
SELECT 'series', CAST(series_id AS VARCHAR), 'too_long' FROM series_catalog
  WHERE length(studyid) > 64 OR length(seriesinstanceuid) > 64 OR length(bodypartexamined) > 64 OR length(modality) > 16 OR length(institutionname) > 255 OR length(institutionaldepartmentname) > 255 OR length(seriesdescription) > 255
)
