SELECT sopinstanceuid, count(*) AS copies, min(path) AS first_path, sum(byte_size) AS total_bytes
FROM stored_files WHERE error IS NULL AND sopinstanceuid IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
