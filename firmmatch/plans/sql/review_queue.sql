-- uses: distinct_candidates, verdicts
SELECT source_id, response_id, duns, confidence_code, grade,
    CASE WHEN confidence_code >= 5 AND grade IN ('URL1', 'GEO1', 'UNC') THEN 'accepted_without_name'
         WHEN confidence_code < 5 AND grade[:3] IN ('SIT', 'REG') THEN 'rejected_despite_evidence'
    END AS reason
FROM (
    SELECT * FROM distinct_candidates WHERE candidate_no = 1 AND source_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY source_id ORDER BY requested_at DESC, response_id DESC) = 1
) ANTI JOIN verdicts USING (response_id, duns)
WHERE reason IS NOT NULL AND duns IS NOT NULL
