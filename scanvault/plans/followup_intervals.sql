WITH days AS (
  SELECT patient_id, CAST(study_datetime AS DATE) AS visit_date, count(*) AS studies FROM study_catalog
  WHERE study_datetime IS NOT NULL AND patient_id IN (SELECT patient_id FROM patient_catalog) GROUP BY 1, 2)
SELECT patient_id, visit_date, CAST(row_number() OVER w AS INTEGER) AS visit, studies,
       CAST(visit_date - lag(visit_date) OVER w AS INTEGER) AS days_since_previous,
       CAST(visit_date - min(visit_date) OVER (PARTITION BY patient_id) AS INTEGER) AS days_since_first
FROM days WINDOW w AS (PARTITION BY patient_id ORDER BY visit_date)
