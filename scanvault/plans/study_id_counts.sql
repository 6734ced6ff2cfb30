SELECT studyid AS StudyID, count(*) AS Count FROM study_catalog WHERE studyid IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1
