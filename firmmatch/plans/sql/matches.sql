-- The accepted first candidates that link an account to a company.
-- uses: distinct_candidates
SELECT * FROM distinct_candidates
WHERE candidate_no = 1 AND confidence_code >= 5 AND source_id IS NOT NULL AND duns IS NOT NULL
