SELECT f.seriesinstanceuid, f.studyinstanceuid, f.seriesnumber, f.modality, f.seriesdescription,
       f.bodypartexamined, c.numberofimages
FROM (SELECT seriesinstanceuid, studyinstanceuid, seriesnumber, modality, seriesdescription, bodypartexamined FROM (
    SELECT *, row_number() OVER (PARTITION BY seriesinstanceuid ORDER BY sopinstanceuid) AS rn
    FROM (SELECT DISTINCT * FROM server_instances)) WHERE rn = 1) f
JOIN (SELECT seriesinstanceuid, count(DISTINCT sopinstanceuid) AS numberofimages FROM server_instances GROUP BY 1) c
  ON c.seriesinstanceuid = f.seriesinstanceuid
