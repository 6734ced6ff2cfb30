SELECT seq,
       (CASE WHEN regexp_full_match(trim(series_date), '[0-9]{8}') AND try(make_date(TRY_CAST(substr(trim(series_date), 1, 4) AS INTEGER), TRY_CAST(substr(trim(series_date), 5, 2) AS INTEGER), TRY_CAST(substr(trim(series_date), 7, 2) AS INTEGER))) IS NOT NULL THEN CASE
      WHEN series_time IS NULL OR trim(series_time) = '' THEN CAST(try(make_date(TRY_CAST(substr(trim(series_date), 1, 4) AS INTEGER), TRY_CAST(substr(trim(series_date), 5, 2) AS INTEGER), TRY_CAST(substr(trim(series_date), 7, 2) AS INTEGER))) AS TIMESTAMP)
      WHEN regexp_full_match(trim(series_time), '([0-9]{2})(([0-9]{2})(([0-9]{2})([.][0-9]{1,6})?)?)?')
           AND TRY_CAST(substr(trim(series_time), 1, 2) AS BIGINT) < 24 AND coalesce(TRY_CAST(substr(trim(series_time), 3, 2) AS BIGINT), 0) < 60 AND coalesce(TRY_CAST(substr(trim(series_time), 5, 2) AS BIGINT), 0) < 60
      THEN CAST(try(make_date(TRY_CAST(substr(trim(series_date), 1, 4) AS INTEGER), TRY_CAST(substr(trim(series_date), 5, 2) AS INTEGER), TRY_CAST(substr(trim(series_date), 7, 2) AS INTEGER))) AS TIMESTAMP) + to_hours(TRY_CAST(substr(trim(series_time), 1, 2) AS BIGINT)) + to_minutes(coalesce(TRY_CAST(substr(trim(series_time), 3, 2) AS BIGINT), 0)) + to_seconds(coalesce(TRY_CAST(substr(trim(series_time), 5, 2) AS BIGINT), 0)) + to_microseconds((CASE WHEN length(trim(series_time)) > 7 THEN TRY_CAST(rpad(substr(trim(series_time), 8), 6, '0') AS BIGINT) ELSE 0 END))
    END END) AS series_datetime,
       (CASE WHEN regexp_full_match(trim(seriesnumber), '[+-]?[0-9]+') THEN TRY_CAST(trim(seriesnumber) AS INTEGER) END) AS seriesnumber,
       (CASE WHEN regexp_full_match(trim(numberofimages), '[+-]?[0-9]+') THEN TRY_CAST(trim(numberofimages) AS INTEGER) END) AS numberofimages,
       (CASE WHEN regexp_full_match(trim(number_of_slices), '[+-]?[0-9]+') THEN TRY_CAST(trim(number_of_slices) AS INTEGER) END) AS number_of_slices,
       (CASE WHEN regexp_full_match(trim(slice_thickness), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(slice_thickness) AS DOUBLE) END) AS slice_thickness,
       (CASE WHEN regexp_full_match(trim(kvp), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(kvp) AS DOUBLE) END) AS kvp
FROM (SELECT DISTINCT * FROM series_feed WHERE status IN (65280, 65281))
