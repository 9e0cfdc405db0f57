-- uses: graded
SELECT response_id, candidate_no, isPrimary, phoneMatch, isExec, urlMatch, exactName, strongName,
    closeName, regNoMatch, isRegistered
FROM graded
