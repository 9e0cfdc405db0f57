-- uses: matches
WITH RECURSIVE links AS (
    SELECT DISTINCT source_id, duns FROM matches
), reached AS (
    SELECT source_id, duns FROM links
    UNION
    SELECT reached.source_id, onward.duns
    FROM reached
    JOIN links AS back ON back.duns = reached.duns
    JOIN links AS onward ON onward.source_id = back.source_id
)
SELECT reached.source_id, min(links.source_id) AS cluster_id,
    count(DISTINCT links.source_id) AS accounts, count(DISTINCT duns) AS companies
FROM reached JOIN links USING (duns)
GROUP BY reached.source_id
