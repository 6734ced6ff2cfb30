SELECT date_trunc('hour', logged_at) AS hour, worker, count(*) AS series_completed,
       coalesce(sum(files_received), 0) AS files_received
FROM (SELECT DISTINCT * FROM transfer_log) WHERE status = 'complete'
GROUP BY 1, 2
