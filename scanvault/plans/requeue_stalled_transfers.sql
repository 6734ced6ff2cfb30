WITH winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seriesinstanceuid ORDER BY logged_at DESC, event_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM transfer_log)) WHERE rn = 1)
SELECT s.series_id, s.seriesinstanceuid, w.worker, w.logged_at AS started_at,
       date_diff('microsecond', w.logged_at, TIMESTAMP '2027-01-01 00:00:00') / 3600000000.0 AS hours_waiting
FROM series_catalog s JOIN winners w ON w.seriesinstanceuid = s.seriesinstanceuid
WHERE w.status = 'in_progress' AND s.download_status = 'in_progress'
  AND date_diff('microsecond', w.logged_at, TIMESTAMP '2027-01-01 00:00:00') / 3600000000.0 >= 24.0
