SELECT institutionname, modality, bodypartexamined, count(*) AS series,
       coalesce(sum(numberofimages), 0) AS images,
       count(*) FILTER (WHERE download_status = 'complete') AS downloaded
FROM series_catalog GROUP BY ALL
