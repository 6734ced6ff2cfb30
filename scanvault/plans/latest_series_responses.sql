SELECT seq, studyinstanceuid, seriesinstanceuid, numberofimages, seriesdescription, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY seriesinstanceuid ORDER BY seq DESC) AS rn
      FROM (SELECT DISTINCT * FROM series_feed WHERE status IN (65280, 65281) AND NOT (seriesinstanceuid IS NULL OR seriesinstanceuid = '')))
WHERE rn = 1
