SELECT series_id, seriesinstanceuid, download_status FROM series_catalog s
WHERE s.seriesinstanceuid IS NULL
   OR NOT EXISTS (SELECT 1 FROM server_instances o WHERE o.seriesinstanceuid = s.seriesinstanceuid)
