-- uses: usable
SELECT response_id, candidate_no, duns, confidence_code, confidence_code >= 5 AS accepted
FROM usable
