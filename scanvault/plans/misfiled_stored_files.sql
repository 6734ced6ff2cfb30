WITH f AS (
  SELECT path, seriesinstanceuid, string_split(substr(path, 24), '/') AS parts
  FROM stored_files
  WHERE starts_with(path, '/srv/imaging/downloads/') AND suffix(path, '.dcm') AND error IS NULL
    AND seriesinstanceuid IS NOT NULL)
SELECT f.path, f.seriesinstanceuid, f.parts[2] AS folder_name,
       coalesce(s.seriesdescription, 'Unknown_Series') AS catalog_name
FROM f JOIN series_catalog s ON s.seriesinstanceuid = f.seriesinstanceuid
WHERE len(f.parts) = 3 AND f.parts[2] <> coalesce(s.seriesdescription, 'Unknown_Series')
