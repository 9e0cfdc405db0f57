-- Each record's best entry, as a flat candidate.
-- uses: scores
SELECT company_records.*, record_id AS response_id, 1 AS candidate_no, duns,
    entry.name AS match_name, entry.streetaddress AS match_streetaddress, entry.city AS match_city,
    entry.country AS match_country, entry.postal_code AS match_postal_code,
    entry.status AS match_status, len(entry.registration_numbers) AS registration_count,
    confidence_code, name_score, match_grade, 11 AS component_count,
    if(match_grade[1] IN ('A', 'B'), '00', '') AS data_profile
FROM company_records
JOIN scores ON id = record_id
JOIN company_directory AS entry USING (duns)
WHERE side = 'record' AND listing = 'entry' AND place = 1
