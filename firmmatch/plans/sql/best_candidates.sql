-- uses: scores
SELECT id AS record_id, place AS candidate_no, duns, confidence_code, name_score
FROM scores
WHERE side = 'record' AND listing = 'entry' AND place <= 3
