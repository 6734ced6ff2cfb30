WITH st AS (
  SELECT seriesinstanceuid, count(DISTINCT sopinstanceuid) AS stored FROM stored_files
  WHERE error IS NULL AND seriesinstanceuid IS NOT NULL GROUP BY 1),
sv AS (SELECT seriesinstanceuid, count(DISTINCT sopinstanceuid) AS on_server FROM server_instances GROUP BY 1),
j AS (
  SELECT s.series_id, s.seriesinstanceuid, s.numberofimages AS expected,
         coalesce(st.stored, 0) AS stored, coalesce(sv.on_server, 0) AS on_server
  FROM series_catalog s
  LEFT JOIN st ON st.seriesinstanceuid = s.seriesinstanceuid
  LEFT JOIN sv ON sv.seriesinstanceuid = s.seriesinstanceuid
  WHERE s.download_status = 'complete')
SELECT *, CASE WHEN stored = 0 THEN 'missing' WHEN expected IS NULL THEN 'unknown'
               WHEN stored < expected THEN 'short' WHEN on_server > expected THEN 'grown' ELSE 'ok' END AS status
FROM j
