WITH progress AS (
  SELECT p.patient_id, count(*) AS total_series,
         count(*) FILTER (WHERE s.download_status = 'complete') AS series_downloaded
  FROM series_catalog s JOIN study_catalog st ON st.studyinstanceuid = s.studyinstanceuid JOIN patient_catalog p ON p.patient_id = st.patient_id
  GROUP BY p.patient_id),
c AS (SELECT patient_id, patient_id || '__seriesCount' || CAST(total_series AS VARCHAR) || '.zip' AS archive_name
      FROM progress WHERE series_downloaded = total_series),
made AS (SELECT c.*, a.modified_at AS made_at FROM c JOIN archive_files a ON a.path = '/srv/imaging/compressed/' || c.archive_name)
SELECT m.archive_name, m.patient_id, count(*) FILTER (WHERE f.modified_at > m.made_at) AS newer_files,
       count(*) AS members, sum(f.byte_size) AS member_bytes
FROM made m JOIN stored_files f ON starts_with(f.path, '/srv/imaging/downloads/' || m.patient_id || '/')
GROUP BY 1, 2 HAVING newer_files > 0
