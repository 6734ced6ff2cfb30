WITH pending AS (
  SELECT s.series_id, s.seriesinstanceuid, s.seriesdescription, st.patient_id, s.studyinstanceuid, s.numberofimages
  FROM series_catalog s JOIN study_catalog st ON st.studyinstanceuid = s.studyinstanceuid
  WHERE (s.download_status IS NULL OR s.download_status = '')
    AND st.patient_id IN (SELECT patient_id FROM patient_catalog)),
objs AS (SELECT DISTINCT * FROM server_instances),
stored AS (
  SELECT p.series_id, count(DISTINCT o.sopinstanceuid) AS files_stored
  FROM pending p JOIN objs o ON o.patient_id = p.patient_id AND o.studyinstanceuid = p.studyinstanceuid
       AND o.seriesinstanceuid = p.seriesinstanceuid
  WHERE o.sopclassuid IN ('1.2.840.10008.5.1.4.1.1.2', '1.2.840.10008.5.1.4.1.1.4', '1.2.840.10008.5.1.4.1.1.7')
  GROUP BY p.series_id)
SELECT p.series_id, p.seriesinstanceuid,
       CAST(ceil(row_number() OVER (ORDER BY p.seriesinstanceuid NULLS LAST, p.series_id) / 1000.0) AS INTEGER) AS round,
       coalesce(s.files_stored, 0) AS files_stored,
       CASE WHEN coalesce(s.files_stored, 0) > 0 THEN 'complete' ELSE 'pending' END AS final_status
FROM pending p LEFT JOIN stored s ON s.series_id = p.series_id
