-- uses: local_candidates as gradable, grading
SELECT * EXCLUDE (response_id, candidate_no) FROM grading
