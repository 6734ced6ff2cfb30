SELECT studyid AS StudyID, patient_id AS PatientID, study_datetime AS StudyDatetime,
       studyinstanceuid AS StudyInstanceUID, accession_number AS AccessionNumber
FROM study_catalog
