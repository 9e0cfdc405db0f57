WITH sized AS (SELECT *, count(*) OVER (PARTITION BY reg_id) AS size FROM watchlist_members)
SELECT a.reg_id AS reg_id_a, b.reg_id AS reg_id_b, a.size AS members_a, b.size AS members_b,
    count(DISTINCT duns) AS shared, shared / (a.size + b.size - shared) AS jaccard
FROM sized AS a JOIN sized AS b USING (duns)
WHERE a.reg_id < b.reg_id
GROUP BY a.reg_id, b.reg_id, a.size, b.size
