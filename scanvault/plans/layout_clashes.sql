WITH dests AS (
  SELECT path AS source,
         CASE WHEN patient_id = '' OR seriesdescription = '' OR seriesinstanceuid IS NULL OR seriesinstanceuid = ''
              THEN NULL
              ELSE '/srv/imaging/organized/' || coalesce(patient_id, 'Unknown') || '/'
                   || replace(coalesce(seriesdescription, 'No_Description'), ' ', '_') || '___'
                   || (CASE WHEN contains(seriesinstanceuid, '.') THEN array_to_string(string_split(seriesinstanceuid, '.')[-2:], '.') ELSE seriesinstanceuid END)
                   || '/' || regexp_extract(path, '[^/]*$') END AS destination
  FROM stored_files WHERE error IS NULL AND suffix(lower(path), '.dcm')),
c AS (SELECT destination, count(*) AS sources FROM dests WHERE destination IS NOT NULL GROUP BY 1)
SELECT c.destination, c.sources, o.path IS NOT NULL AS existing, o.byte_size AS existing_bytes
FROM c LEFT JOIN organized_files o ON o.path = c.destination
WHERE o.path IS NOT NULL OR c.sources >= 2
