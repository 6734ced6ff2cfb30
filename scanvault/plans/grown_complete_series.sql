SELECT s.series_id, s.seriesinstanceuid, s.numberofimages, c.on_server
FROM series_catalog s
JOIN (SELECT seriesinstanceuid, count(DISTINCT sopinstanceuid) AS on_server FROM server_instances GROUP BY 1) c
  ON c.seriesinstanceuid = s.seriesinstanceuid
WHERE s.download_status = 'complete' AND c.on_server > s.numberofimages
