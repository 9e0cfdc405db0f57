-- uses: matched_companies
SELECT reg_id, count(member.duns) AS members,
    count(*) FILTER (status = 'Active') AS active,
    count(*) FILTER (status != 'Active') AS not_active,
    count(entry.duns) FILTER (status IS NULL) AS status_unknown,
    count(member.duns) FILTER (entry.duns IS NULL) AS not_listed,
    count(member.duns) FILTER (accounts IS NULL) AS without_account
FROM watchlists
FULL JOIN watchlist_members AS member USING (reg_id)
LEFT JOIN company_directory AS entry ON entry.duns = member.duns
LEFT JOIN matched_companies ON matched_companies.duns = member.duns
GROUP BY reg_id
