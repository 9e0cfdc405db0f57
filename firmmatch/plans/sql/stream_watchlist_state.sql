-- uses: watchlist_replay, valid_requests
SELECT reg_id, duns, last(seq ORDER BY requested_at, seq) AS last_seq
FROM watchlist_replay LEFT JOIN valid_requests USING (reg_id, duns)
GROUP BY reg_id, duns
