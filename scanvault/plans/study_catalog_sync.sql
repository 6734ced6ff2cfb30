WITH rows AS (
  SELECT DISTINCT seq, patient_id, studyinstanceuid, study_date, study_time, studyid, accession_number
  FROM study_feed
  WHERE status IN (65280, 65281) AND NOT (studyid IS NULL OR studyid = '') AND NOT (patient_id IS NULL OR patient_id = '') AND NOT (studyinstanceuid IS NULL OR studyinstanceuid = '')
    AND patient_id IN (SELECT patient_id FROM patient_catalog)),
kept AS (
  SELECT * EXCLUDE (rn), (CASE WHEN regexp_full_match(trim(study_date), '[0-9]{8}') AND try(make_date(TRY_CAST(substr(trim(study_date), 1, 4) AS INTEGER), TRY_CAST(substr(trim(study_date), 5, 2) AS INTEGER), TRY_CAST(substr(trim(study_date), 7, 2) AS INTEGER))) IS NOT NULL THEN CASE
      WHEN study_time IS NULL OR trim(study_time) = '' THEN CAST(try(make_date(TRY_CAST(substr(trim(study_date), 1, 4) AS INTEGER), TRY_CAST(substr(trim(study_date), 5, 2) AS INTEGER), TRY_CAST(substr(trim(study_date), 7, 2) AS INTEGER))) AS TIMESTAMP)
      WHEN regexp_full_match(trim(study_time), '([0-9]{2})(([0-9]{2})(([0-9]{2})([.][0-9]{1,6})?)?)?')
           AND TRY_CAST(substr(trim(study_time), 1, 2) AS BIGINT) < 24 AND coalesce(TRY_CAST(substr(trim(study_time), 3, 2) AS BIGINT), 0) < 60 AND coalesce(TRY_CAST(substr(trim(study_time), 5, 2) AS BIGINT), 0) < 60
      THEN CAST(try(make_date(TRY_CAST(substr(trim(study_date), 1, 4) AS INTEGER), TRY_CAST(substr(trim(study_date), 5, 2) AS INTEGER), TRY_CAST(substr(trim(study_date), 7, 2) AS INTEGER))) AS TIMESTAMP) + to_hours(TRY_CAST(substr(trim(study_time), 1, 2) AS BIGINT)) + to_minutes(coalesce(TRY_CAST(substr(trim(study_time), 3, 2) AS BIGINT), 0)) + to_seconds(coalesce(TRY_CAST(substr(trim(study_time), 5, 2) AS BIGINT), 0)) + to_microseconds((CASE WHEN length(trim(study_time)) > 7 THEN TRY_CAST(rpad(substr(trim(study_time), 8), 6, '0') AS BIGINT) ELSE 0 END))
    END END) AS study_datetime FROM (
    SELECT *, row_number() OVER (PARTITION BY studyinstanceuid ORDER BY seq DESC) AS rn FROM rows)
  WHERE rn = 1)
SELECT coalesce(c.studyinstanceuid, k.studyinstanceuid) AS studyinstanceuid,
       CASE WHEN c.studyinstanceuid IS NOT NULL THEN c.studyid ELSE k.studyid END AS studyid,
       CASE WHEN k.studyinstanceuid IS NOT NULL THEN k.patient_id ELSE c.patient_id END AS patient_id,
       CASE WHEN k.studyinstanceuid IS NOT NULL THEN k.study_datetime ELSE c.study_datetime END AS study_datetime,
       CASE WHEN k.studyinstanceuid IS NOT NULL THEN k.accession_number ELSE c.accession_number END AS accession_number,
       CASE WHEN c.studyinstanceuid IS NOT NULL THEN c.date_created ELSE TIMESTAMP '2027-01-01 00:00:00' END AS date_created,
       CASE WHEN k.studyinstanceuid IS NOT NULL THEN TIMESTAMP '2027-01-01 00:00:00' ELSE c.date_modified END AS date_modified
FROM study_catalog c FULL OUTER JOIN kept k ON c.studyinstanceuid = k.studyinstanceuid
