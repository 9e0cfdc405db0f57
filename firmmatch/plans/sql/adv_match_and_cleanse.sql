-- uses: graded
SELECT * EXCLUDE (response_id, candidate_no) FROM graded
