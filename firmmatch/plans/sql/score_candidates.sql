-- uses: scores
SELECT id AS record_id, duns, match_grade, name_score, confidence_code
FROM scores
WHERE side = 'record' AND listing = 'entry'
