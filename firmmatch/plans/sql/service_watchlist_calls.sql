-- uses: valid_requests
SELECT seq AS call_id, reg_id, duns, is_delete,
    CASE WHEN coalesce(NOT lag(is_delete) OVER (PARTITION BY reg_id, duns ORDER BY seq), listed)
         THEN if(is_delete, 'deleted', 'already_registered')
         ELSE if(is_delete, 'not_registered', 'added') END AS outcome
FROM valid_requests
LEFT JOIN (SELECT DISTINCT reg_id, duns, true AS listed FROM watchlist_members) USING (reg_id, duns)
