-- uses: uncapped_pairs as pairs, scores
SELECT id AS record_id, place AS candidate_no, duns, confidence_code, name_score
FROM scores
WHERE listing = 'entry' AND place = 1 AND confidence_code >= 5
