-- uses: current_matches
SELECT source_id, response_id, requested_at AS matched_at, duns, confidence_code, grade
FROM current_matches
