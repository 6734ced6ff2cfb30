WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY seq DESC) AS rn
    FROM (SELECT DISTINCT seq, patient_id, patient_name, patient_sex FROM patient_feed
          WHERE status IN (65280, 65281) AND patient_id IS NOT NULL AND patient_id <> '' AND ((length(patient_id) > 5 AND substr(patient_id, 5, 1) = '-' AND regexp_full_match(substr(patient_id, 1, 4), '[0-9]{4}') AND TRY_CAST(substr(patient_id, 1, 4) AS INTEGER) < 5000) OR patient_id IN ('QAPHANTOM-01')))) WHERE rn = 1)
SELECT coalesce(c.patient_id, k.patient_id) AS patient_id,
       CASE WHEN k.patient_id IS NOT NULL THEN k.patient_name ELSE c.patient_name END AS patient_name,
       CASE WHEN k.patient_id IS NOT NULL THEN k.patient_sex ELSE c.patient_sex END AS patient_sex,
       CASE WHEN c.patient_id IS NOT NULL THEN c.date_created ELSE TIMESTAMP '2027-01-01 00:00:00' END AS date_created,
       CASE WHEN k.patient_id IS NOT NULL THEN TIMESTAMP '2027-01-01 00:00:00' ELSE c.date_modified END AS date_modified
FROM patient_catalog c FULL OUTER JOIN kept k ON c.patient_id = k.patient_id
