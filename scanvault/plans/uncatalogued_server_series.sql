WITH o AS (SELECT DISTINCT * FROM server_instances
           WHERE seriesinstanceuid NOT IN (SELECT seriesinstanceuid FROM series_catalog WHERE seriesinstanceuid IS NOT NULL)),
f AS (SELECT seriesinstanceuid, studyinstanceuid FROM (
        SELECT *, row_number() OVER (PARTITION BY seriesinstanceuid ORDER BY sopinstanceuid) AS rn FROM o) WHERE rn = 1),
c AS (SELECT seriesinstanceuid, count(DISTINCT sopinstanceuid) AS objects FROM o GROUP BY 1)
SELECT f.seriesinstanceuid, f.studyinstanceuid,
       f.studyinstanceuid IN (SELECT studyinstanceuid FROM study_catalog WHERE studyinstanceuid IS NOT NULL) AS study_catalogued,
       c.objects
FROM f JOIN c ON c.seriesinstanceuid = f.seriesinstanceuid
