SELECT DISTINCT f.seq, f.seriesinstanceuid, f.studyinstanceuid, st.studyid
FROM series_feed f JOIN study_catalog st ON st.studyinstanceuid = f.studyinstanceuid
WHERE f.status IN (65280, 65281)
