-- Each usable candidate once, with its grade.
-- uses: usable, graded
SELECT DISTINCT usable.* EXCLUDE (grade_components, profile_components), grade
FROM usable
JOIN (SELECT DISTINCT response_id, candidate_no, customMatchGrade AS grade FROM graded)
    USING (response_id, candidate_no)
