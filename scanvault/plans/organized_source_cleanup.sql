WITH dests AS (
  SELECT path AS source, byte_size,
         CASE WHEN patient_id = '' OR seriesdescription = '' OR seriesinstanceuid IS NULL OR seriesinstanceuid = ''
              THEN NULL
              ELSE '/srv/imaging/organized/' || coalesce(patient_id, 'Unknown') || '/'
                   || replace(coalesce(seriesdescription, 'No_Description'), ' ', '_') || '___'
                   || (CASE WHEN contains(seriesinstanceuid, '.') THEN array_to_string(string_split(seriesinstanceuid, '.')[-2:], '.') ELSE seriesinstanceuid END)
                   || '/' || regexp_extract(path, '[^/]*$') END AS destination
  FROM stored_files WHERE error IS NULL AND suffix(lower(path), '.dcm'))
SELECT d.source, d.destination, d.byte_size, d.byte_size = o.byte_size AS verified
FROM dests d JOIN organized_files o ON o.path = d.destination
