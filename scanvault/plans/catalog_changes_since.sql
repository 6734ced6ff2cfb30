SELECT 'patient' AS table_name, patient_id AS row_key, CASE WHEN date_created > TIMESTAMP '2026-10-01 00:00:00' THEN 'created' ELSE 'modified' END AS change, date_modified FROM patient_catalog WHERE date_created > TIMESTAMP '2026-10-01 00:00:00' OR date_modified > TIMESTAMP '2026-10-01 00:00:00'
UNION ALL
SELECT 'study' AS table_name, studyinstanceuid AS row_key, CASE WHEN date_created > TIMESTAMP '2026-10-01 00:00:00' THEN 'created' ELSE 'modified' END AS change, date_modified FROM study_catalog WHERE date_created > TIMESTAMP '2026-10-01 00:00:00' OR date_modified > TIMESTAMP '2026-10-01 00:00:00'
UNION ALL
SELECT 'series' AS table_name, CAST(series_id AS VARCHAR) AS row_key, CASE WHEN date_created > TIMESTAMP '2026-10-01 00:00:00' THEN 'created' ELSE 'modified' END AS change, date_modified FROM series_catalog WHERE date_created > TIMESTAMP '2026-10-01 00:00:00' OR date_modified > TIMESTAMP '2026-10-01 00:00:00'
