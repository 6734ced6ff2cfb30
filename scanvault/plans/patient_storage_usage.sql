WITH f AS (
  SELECT split_part(substr(path, 24), '/', 1) AS patient_id, error, byte_size
  FROM stored_files WHERE starts_with(path, '/srv/imaging/downloads/'))
SELECT patient_id, count(*) AS files, count(*) FILTER (WHERE error IS NULL) AS readable_files,
       sum(byte_size) AS total_bytes, sum(byte_size) / (SELECT sum(byte_size) FROM f) AS share
FROM f GROUP BY 1
