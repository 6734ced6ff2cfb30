WITH winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seriesinstanceuid ORDER BY logged_at DESC, event_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM transfer_log)) WHERE rn = 1)
SELECT s.series_id, s.seriesinstanceuid,
       CASE WHEN w.seriesinstanceuid IS NOT NULL THEN w.status ELSE s.download_status END AS download_status,
       CASE WHEN w.seriesinstanceuid IS NOT NULL THEN TIMESTAMP '2027-01-01 00:00:00' ELSE s.date_modified END AS date_modified
FROM series_catalog s LEFT JOIN winners w ON w.seriesinstanceuid = s.seriesinstanceuid
