-- uses: candidates
SELECT response_id, candidate_no, status, duns FROM candidates
