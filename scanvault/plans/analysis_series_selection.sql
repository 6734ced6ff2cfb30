WITH images AS (
  SELECT seriesinstanceuid, sopinstanceuid, min(path) AS path FROM stored_files
  WHERE error IS NULL AND sopinstanceuid IS NOT NULL GROUP BY 1, 2),
listed AS (SELECT seriesinstanceuid, count(*) AS images, list(path ORDER BY path) AS paths FROM images GROUP BY 1),
ranked AS (
  SELECT s.studyinstanceuid, st.patient_id, s.series_id, s.seriesinstanceuid, s.slice_thickness, l.images, l.paths,
         row_number() OVER (PARTITION BY s.studyinstanceuid ORDER BY s.slice_thickness, l.images DESC, s.series_id) AS rn
  FROM series_catalog s JOIN study_catalog st ON st.studyinstanceuid = s.studyinstanceuid
       JOIN patient_catalog p ON p.patient_id = st.patient_id JOIN listed l ON l.seriesinstanceuid = s.seriesinstanceuid
  WHERE s.modality = 'CT' AND s.download_status = 'complete' AND s.validation = 'complete'
    AND s.slice_thickness > 0 AND NOT isnan(s.slice_thickness) AND l.images >= 10)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
