-- Each reply once, with its first candidate if it is ok, and its outcome.
-- uses: replies
SELECT DISTINCT * EXCLUDE (found),
    if(status = 'ok', found[1].organization.duns, NULL) AS duns,
    if(status = 'ok', found[1].matchQualityInformation.confidenceCode, NULL) AS confidence_code,
    CASE WHEN status = 'ok' THEN if(confidence_code >= 5, 'accepted', 'rejected')
         WHEN status = 'no_candidates' AND error_code IS NULL THEN 'unmatched'
         ELSE 'failed' END AS outcome
FROM replies
