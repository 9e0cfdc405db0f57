-- uses: valid_requests
SELECT *, CASE outcome WHEN 'added' THEN '21113' WHEN 'already_registered' THEN '21012' END AS code
FROM (
    SELECT seq, reg_id, duns,
        CASE WHEN seq NOT IN (SELECT seq FROM valid_requests) THEN 'invalid'
             WHEN present IS NULL AND seq = min(seq) OVER (PARTITION BY reg_id, duns) THEN 'added'
             ELSE 'already_registered' END AS outcome
    FROM watchlist_requests
    LEFT JOIN (SELECT DISTINCT *, true AS present FROM watchlist_members) USING (reg_id, duns)
    WHERE NOT is_delete
)
