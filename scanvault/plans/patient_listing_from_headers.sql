SELECT f.patient_id, f.patient_name, f.patient_sex, c.studies
FROM (SELECT patient_id, patient_name, patient_sex FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY sopinstanceuid) AS rn
    FROM (SELECT DISTINCT * FROM server_instances WHERE patient_id IS NOT NULL)) WHERE rn = 1) f
JOIN (SELECT patient_id, count(DISTINCT studyinstanceuid) AS studies FROM server_instances
      WHERE patient_id IS NOT NULL GROUP BY 1) c ON c.patient_id = f.patient_id
