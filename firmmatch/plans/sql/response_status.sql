-- uses: replies
SELECT response_id, status, candidate_count, error_code FROM replies
