-- uses: matched_companies, ancestors, corporate_family_roots
WITH credited AS (
    SELECT coalesce(ancestor, duns) AS owner, duns AS company, accounts
    FROM matched_companies
    LEFT JOIN (SELECT * FROM ancestors JOIN corporate_family_roots USING (duns) WHERE NOT circular)
        USING (duns)
)
SELECT owner AS duns, sum(if(owner = company, accounts, 0))::BIGINT AS direct_accounts,
    sum(accounts)::BIGINT AS total_accounts, count(*) AS matched_companies
FROM credited
GROUP BY owner
