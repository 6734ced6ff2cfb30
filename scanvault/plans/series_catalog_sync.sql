WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seriesinstanceuid ORDER BY seq DESC) AS rn
    FROM (SELECT DISTINCT * FROM series_feed
          WHERE status IN (65280, 65281) AND NOT (seriesinstanceuid IS NULL OR seriesinstanceuid = '')
            AND studyinstanceuid IN (SELECT studyinstanceuid FROM study_catalog))) WHERE rn = 1),
t AS (SELECT kept.*, st.studyid AS parent_studyid, (CASE WHEN regexp_full_match(trim(kept.series_date), '[0-9]{8}') AND try(make_date(TRY_CAST(substr(trim(kept.series_date), 1, 4) AS INTEGER), TRY_CAST(substr(trim(kept.series_date), 5, 2) AS INTEGER), TRY_CAST(substr(trim(kept.series_date), 7, 2) AS INTEGER))) IS NOT NULL THEN CASE
      WHEN kept.series_time IS NULL OR trim(kept.series_time) = '' THEN CAST(try(make_date(TRY_CAST(substr(trim(kept.series_date), 1, 4) AS INTEGER), TRY_CAST(substr(trim(kept.series_date), 5, 2) AS INTEGER), TRY_CAST(substr(trim(kept.series_date), 7, 2) AS INTEGER))) AS TIMESTAMP)
      WHEN regexp_full_match(trim(kept.series_time), '([0-9]{2})(([0-9]{2})(([0-9]{2})([.][0-9]{1,6})?)?)?')
           AND TRY_CAST(substr(trim(kept.series_time), 1, 2) AS BIGINT) < 24 AND coalesce(TRY_CAST(substr(trim(kept.series_time), 3, 2) AS BIGINT), 0) < 60 AND coalesce(TRY_CAST(substr(trim(kept.series_time), 5, 2) AS BIGINT), 0) < 60
      THEN CAST(try(make_date(TRY_CAST(substr(trim(kept.series_date), 1, 4) AS INTEGER), TRY_CAST(substr(trim(kept.series_date), 5, 2) AS INTEGER), TRY_CAST(substr(trim(kept.series_date), 7, 2) AS INTEGER))) AS TIMESTAMP) + to_hours(TRY_CAST(substr(trim(kept.series_time), 1, 2) AS BIGINT)) + to_minutes(coalesce(TRY_CAST(substr(trim(kept.series_time), 3, 2) AS BIGINT), 0)) + to_seconds(coalesce(TRY_CAST(substr(trim(kept.series_time), 5, 2) AS BIGINT), 0)) + to_microseconds((CASE WHEN length(trim(kept.series_time)) > 7 THEN TRY_CAST(rpad(substr(trim(kept.series_time), 8), 6, '0') AS BIGINT) ELSE 0 END))
    END END) AS series_dt
      FROM kept JOIN study_catalog st ON st.studyinstanceuid = kept.studyinstanceuid),
n AS (SELECT seriesinstanceuid,
             (SELECT coalesce(max(series_id), 0) FROM series_catalog) + row_number() OVER (ORDER BY seriesinstanceuid) AS new_id
      FROM t WHERE seriesinstanceuid NOT IN (SELECT seriesinstanceuid FROM series_catalog WHERE seriesinstanceuid IS NOT NULL))
SELECT CASE WHEN c.series_id IS NOT NULL THEN c.series_id ELSE n.new_id END AS series_id,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN t.parent_studyid ELSE c.studyid END AS studyid,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN t.studyinstanceuid ELSE c.studyinstanceuid END AS studyinstanceuid,
       coalesce(c.seriesinstanceuid, t.seriesinstanceuid) AS seriesinstanceuid,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN t.series_dt ELSE c.series_datetime END AS series_datetime,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN (CASE WHEN regexp_full_match(trim(t.seriesnumber), '[+-]?[0-9]+') THEN TRY_CAST(trim(t.seriesnumber) AS INTEGER) END) ELSE c.seriesnumber END AS seriesnumber,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN t.modality ELSE c.modality END AS modality,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN t.institutionname ELSE c.institutionname END AS institutionname,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN t.institutionaldepartmentname ELSE c.institutionaldepartmentname END AS institutionaldepartmentname,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN t.seriesdescription ELSE c.seriesdescription END AS seriesdescription,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN t.bodypartexamined ELSE c.bodypartexamined END AS bodypartexamined,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN (CASE WHEN regexp_full_match(trim(t.numberofimages), '[+-]?[0-9]+') THEN TRY_CAST(trim(t.numberofimages) AS INTEGER) END) ELSE c.numberofimages END AS numberofimages,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN t.comments_on_radiation_dose ELSE c.comments_on_radiation_dose END AS comments_on_radiation_dose,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN t.convolution_kernel ELSE c.convolution_kernel END AS convolution_kernel,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN t.protocol_name ELSE c.protocol_name END AS protocol_name,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN (CASE WHEN regexp_full_match(trim(t.slice_thickness), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(t.slice_thickness) AS DOUBLE) END) ELSE c.slice_thickness END AS slice_thickness,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN (CASE WHEN regexp_full_match(trim(t.number_of_slices), '[+-]?[0-9]+') THEN TRY_CAST(trim(t.number_of_slices) AS INTEGER) END) ELSE c.number_of_slices END AS number_of_slices,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN (CASE WHEN regexp_full_match(trim(t.spacing_between_slices), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(t.spacing_between_slices) AS DOUBLE) END) ELSE c.spacing_between_slices END AS spacing_between_slices,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN (CASE WHEN regexp_full_match(trim(t.kvp), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(t.kvp) AS DOUBLE) END) ELSE c.kvp END AS kvp,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN t.detector_configuration ELSE c.detector_configuration END AS detector_configuration,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN t.aice ELSE c.aice END AS aice,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN t.aidr_3d_estd ELSE c.aidr_3d_estd END AS aidr_3d_estd,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN t.patient_comments ELSE c.patient_comments END AS patient_comments,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN t.scan_options ELSE c.scan_options END AS scan_options,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN t.vol ELSE c.vol END AS vol,
       CASE WHEN c.series_id IS NOT NULL THEN c.download_status END AS download_status,
       CASE WHEN c.series_id IS NOT NULL THEN c.validation END AS validation,
       CASE WHEN c.series_id IS NOT NULL THEN c.date_created ELSE TIMESTAMP '2027-01-01 00:00:00' END AS date_created,
       CASE WHEN t.seriesinstanceuid IS NOT NULL THEN TIMESTAMP '2027-01-01 00:00:00' ELSE c.date_modified END AS date_modified
FROM series_catalog c FULL OUTER JOIN t ON c.seriesinstanceuid = t.seriesinstanceuid
LEFT JOIN n ON n.seriesinstanceuid = t.seriesinstanceuid
