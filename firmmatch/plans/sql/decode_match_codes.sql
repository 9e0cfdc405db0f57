-- uses: graded
SELECT response_id, candidate_no, COLUMNS('^(MG|MDP)_'), nameMatchScore, matchGradeComponentsCount,
    confidenceCode
FROM graded
