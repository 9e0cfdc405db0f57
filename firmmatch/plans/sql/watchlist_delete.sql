-- uses: valid_requests
SELECT reg_id, duns
FROM watchlist_members ANTI JOIN (FROM valid_requests WHERE is_delete) USING (reg_id, duns)
