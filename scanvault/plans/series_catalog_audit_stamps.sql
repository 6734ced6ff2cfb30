WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seriesinstanceuid ORDER BY seq DESC) AS rn
    FROM (SELECT DISTINCT * FROM series_feed
          WHERE status IN (65280, 65281) AND NOT (seriesinstanceuid IS NULL OR seriesinstanceuid = '')
            AND studyinstanceuid IN (SELECT studyinstanceuid FROM study_catalog))) WHERE rn = 1)
SELECT coalesce(c.seriesinstanceuid, k.seriesinstanceuid) AS seriesinstanceuid,
       CASE WHEN c.series_id IS NOT NULL AND k.seriesinstanceuid IS NOT NULL THEN 'update'
            WHEN k.seriesinstanceuid IS NOT NULL THEN 'insert' ELSE 'keep' END AS action,
       CASE WHEN c.series_id IS NOT NULL THEN c.date_created ELSE TIMESTAMP '2027-01-01 00:00:00' END AS date_created,
       CASE WHEN k.seriesinstanceuid IS NOT NULL THEN TIMESTAMP '2027-01-01 00:00:00' ELSE c.date_modified END AS date_modified
FROM series_catalog c FULL OUTER JOIN kept k ON c.seriesinstanceuid = k.seriesinstanceuid
