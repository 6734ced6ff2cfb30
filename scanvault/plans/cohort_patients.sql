SELECT patient_id, count(DISTINCT seq) AS responses
FROM (SELECT DISTINCT * FROM patient_feed WHERE status IN (65280, 65281))
WHERE ((length(patient_id) > 5 AND substr(patient_id, 5, 1) = '-' AND regexp_full_match(substr(patient_id, 1, 4), '[0-9]{4}') AND TRY_CAST(substr(patient_id, 1, 4) AS INTEGER) < 5000) OR patient_id IN ('QAPHANTOM-01'))
GROUP BY patient_id
