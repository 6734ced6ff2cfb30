WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY seq DESC) AS rn
    FROM (SELECT DISTINCT seq, patient_id, patient_name, patient_sex FROM patient_feed
          WHERE status IN (65280, 65281) AND patient_id IS NOT NULL AND patient_id <> '' AND ((length(patient_id) > 5 AND substr(patient_id, 5, 1) = '-' AND regexp_full_match(substr(patient_id, 1, 4), '[0-9]{4}') AND TRY_CAST(substr(patient_id, 1, 4) AS INTEGER) < 5000) OR patient_id IN ('QAPHANTOM-01')))) WHERE rn = 1)
SELECT c.patient_id, c.patient_name AS old_name, k.patient_name AS new_name,
       c.patient_sex AS old_sex, k.patient_sex AS new_sex,
       (c.patient_name IS NOT NULL AND k.patient_name IS NULL) OR (c.patient_sex IS NOT NULL AND k.patient_sex IS NULL) AS erases
FROM patient_catalog c JOIN kept k ON c.patient_id = k.patient_id
WHERE c.patient_name IS DISTINCT FROM k.patient_name OR c.patient_sex IS DISTINCT FROM k.patient_sex
