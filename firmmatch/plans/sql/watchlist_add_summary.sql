-- uses: watchlist_add_outcomes
SELECT reg_id, count(*) FILTER (outcome = 'added') AS added,
    count(*) FILTER (outcome = 'already_registered') AS already_registered,
    count(*) FILTER (outcome = 'invalid') AS invalid, count(code) AS processed,
    coalesce(max(size), 0) AS members_before, members_before + added AS members_after
FROM watchlist_add_outcomes
LEFT JOIN (SELECT reg_id, count(*) AS size FROM watchlist_members GROUP BY reg_id) USING (reg_id)
GROUP BY reg_id
