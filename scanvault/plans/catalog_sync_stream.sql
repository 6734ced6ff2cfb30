WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY seq DESC) AS rn
    FROM (SELECT DISTINCT seq, patient_id, patient_name, patient_sex FROM patient_feed
          WHERE status IN (65280, 65281) AND patient_id IS NOT NULL AND patient_id <> '' AND ((length(patient_id) > 5 AND substr(patient_id, 5, 1) = '-' AND regexp_full_match(substr(patient_id, 1, 4), '[0-9]{4}') AND TRY_CAST(substr(patient_id, 1, 4) AS INTEGER) < 5000) OR patient_id IN ('QAPHANTOM-01')))) WHERE rn = 1),
patients_next AS (
  SELECT coalesce(c.patient_id, k.patient_id) AS patient_id FROM patient_catalog c FULL OUTER JOIN kept k ON c.patient_id = k.patient_id),
srows AS (
  SELECT DISTINCT seq, patient_id, studyinstanceuid, study_date, study_time, studyid, accession_number
  FROM study_feed
  WHERE status IN (65280, 65281) AND NOT (studyid IS NULL OR studyid = '') AND NOT (patient_id IS NULL OR patient_id = '') AND NOT (studyinstanceuid IS NULL OR studyinstanceuid = '')
    AND patient_id IN (SELECT patient_id FROM patients_next)),
skept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY studyinstanceuid ORDER BY seq DESC) AS rn FROM srows) WHERE rn = 1),
studies_next AS (
  SELECT coalesce(c.studyinstanceuid, k.studyinstanceuid) AS studyinstanceuid,
         CASE WHEN c.studyinstanceuid IS NOT NULL THEN c.studyid ELSE k.studyid END AS studyid,
         CASE WHEN k.studyinstanceuid IS NOT NULL THEN k.patient_id ELSE c.patient_id END AS patient_id
  FROM study_catalog c FULL OUTER JOIN skept k ON c.studyinstanceuid = k.studyinstanceuid),
rkept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seriesinstanceuid ORDER BY seq DESC) AS rn
    FROM (SELECT DISTINCT * FROM series_feed
          WHERE status IN (65280, 65281) AND NOT (seriesinstanceuid IS NULL OR seriesinstanceuid = '')
            AND studyinstanceuid IN (SELECT studyinstanceuid FROM studies_next))) WHERE rn = 1),
series_next AS (
  SELECT c.series_id, coalesce(c.seriesinstanceuid, t.seriesinstanceuid) AS seriesinstanceuid,
         CASE WHEN t.seriesinstanceuid IS NOT NULL THEN t.studyinstanceuid ELSE c.studyinstanceuid END AS studyinstanceuid,
         CASE WHEN t.seriesinstanceuid IS NOT NULL THEN (CASE WHEN regexp_full_match(trim(t.numberofimages), '[+-]?[0-9]+') THEN TRY_CAST(trim(t.numberofimages) AS INTEGER) END) ELSE c.numberofimages END AS numberofimages,
         CASE WHEN c.series_id IS NOT NULL THEN c.download_status END AS download_status
  FROM series_catalog c FULL OUTER JOIN rkept t ON c.seriesinstanceuid = t.seriesinstanceuid),
pending AS (
  SELECT s.seriesinstanceuid, s.studyinstanceuid, st.patient_id
  FROM series_next s JOIN studies_next st ON st.studyinstanceuid = s.studyinstanceuid
  WHERE (s.download_status IS NULL OR s.download_status = '')
    AND st.patient_id IN (SELECT patient_id FROM patients_next)),
fetched AS (
  SELECT DISTINCT p.seriesinstanceuid
  FROM pending p JOIN server_instances o ON o.patient_id = p.patient_id AND o.studyinstanceuid = p.studyinstanceuid
       AND o.seriesinstanceuid = p.seriesinstanceuid
  WHERE o.sopclassuid IN ('1.2.840.10008.5.1.4.1.1.2', '1.2.840.10008.5.1.4.1.1.4', '1.2.840.10008.5.1.4.1.1.7'))
SELECT s.seriesinstanceuid, s.studyinstanceuid, s.numberofimages,
       CASE WHEN s.seriesinstanceuid IN (SELECT seriesinstanceuid FROM fetched) THEN 'complete' ELSE s.download_status END AS download_status
FROM series_next s
