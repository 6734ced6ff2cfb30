WITH done AS (
  SELECT s.series_id, s.seriesinstanceuid, s.studyinstanceuid, st.patient_id
  FROM series_catalog s JOIN study_catalog st ON st.studyinstanceuid = s.studyinstanceuid
  WHERE s.download_status = 'complete' AND st.patient_id IN (SELECT patient_id FROM patient_catalog)),
held AS (SELECT DISTINCT sopinstanceuid FROM stored_files WHERE error IS NULL AND sopinstanceuid IS NOT NULL),
objects AS (
  SELECT DISTINCT d.series_id, o.sopinstanceuid
  FROM done d JOIN server_instances o ON o.patient_id = d.patient_id AND o.studyinstanceuid = d.studyinstanceuid
       AND o.seriesinstanceuid = d.seriesinstanceuid
  WHERE o.sopclassuid IN ('1.2.840.10008.5.1.4.1.1.2', '1.2.840.10008.5.1.4.1.1.4', '1.2.840.10008.5.1.4.1.1.7')),
counts AS (
  SELECT o.series_id, count(*) AS objects, count(*) FILTER (WHERE h.sopinstanceuid IS NULL) AS fetched
  FROM objects o LEFT JOIN held h ON h.sopinstanceuid = o.sopinstanceuid GROUP BY o.series_id)
SELECT d.series_id, d.seriesinstanceuid, d.patient_id, c.objects, c.fetched
FROM done d JOIN counts c ON c.series_id = d.series_id WHERE c.fetched > 0
