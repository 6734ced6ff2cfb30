WITH e AS (SELECT DISTINCT * FROM transfer_log),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seriesinstanceuid ORDER BY logged_at DESC, event_id DESC) AS rn
    FROM e) WHERE rn = 1),
done AS (SELECT * FROM winners WHERE status = 'complete'),
starts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT s.seriesinstanceuid, s.logged_at, s.worker,
           row_number() OVER (PARTITION BY s.seriesinstanceuid ORDER BY s.logged_at DESC, s.event_id DESC) AS rn
    FROM e s JOIN done d ON d.seriesinstanceuid = s.seriesinstanceuid
    WHERE s.status = 'in_progress'
      AND (s.logged_at < d.logged_at OR (s.logged_at = d.logged_at AND s.event_id < d.event_id)))
  WHERE rn = 1)
SELECT d.seriesinstanceuid, s.logged_at AS started_at, d.logged_at AS completed_at,
       s.worker AS started_by, d.worker AS completed_by, d.files_received,
       date_diff('microsecond', s.logged_at, d.logged_at) / 3600000000.0 AS hours
FROM done d LEFT JOIN starts s ON s.seriesinstanceuid = d.seriesinstanceuid
