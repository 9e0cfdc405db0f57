-- uses: scores
SELECT record_id, source_id, duns AS match_duns, company_directory.name AS match_name,
    confidence_code, name_score, match_grade, coalesce(confidence_code >= 5, false) AS accepted
FROM company_records
LEFT JOIN (SELECT * FROM scores WHERE side = 'record' AND listing = 'entry' AND place = 1)
    ON id = record_id
LEFT JOIN company_directory USING (duns)
