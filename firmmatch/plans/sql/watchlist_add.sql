-- uses: valid_requests
SELECT reg_id, duns FROM watchlist_members
UNION
SELECT reg_id, duns FROM valid_requests WHERE NOT is_delete
