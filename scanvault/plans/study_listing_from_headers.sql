SELECT f.studyinstanceuid, f.patient_id, f.studyid, f.study_date, f.study_time, f.accession_number,
       c.series, c.objects
FROM (SELECT studyinstanceuid, patient_id, studyid, study_date, study_time, accession_number FROM (
    SELECT *, row_number() OVER (PARTITION BY studyinstanceuid ORDER BY sopinstanceuid) AS rn
    FROM (SELECT DISTINCT * FROM server_instances)) WHERE rn = 1) f
JOIN (SELECT studyinstanceuid, count(DISTINCT seriesinstanceuid) AS series, count(DISTINCT sopinstanceuid) AS objects
      FROM server_instances GROUP BY 1) c ON c.studyinstanceuid = f.studyinstanceuid
