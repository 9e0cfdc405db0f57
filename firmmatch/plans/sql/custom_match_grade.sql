-- uses: graded
SELECT response_id, candidate_no, customMatchGrade FROM graded
