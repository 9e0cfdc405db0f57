-- uses: usable
SELECT response_id, candidate_no, * EXCLUDE (
    response_id, candidate_no, requested_at, status, candidate_count, error_code, grade_components,
    profile_components)
FROM usable
