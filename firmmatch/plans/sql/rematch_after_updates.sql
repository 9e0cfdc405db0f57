-- uses: scores
SELECT *,
    CASE WHEN old_duns IS NULL THEN 'gained' WHEN new_duns IS NULL THEN 'lost' ELSE 'switched' END
        AS change_kind
FROM (
    SELECT id AS record_id,
        max(duns) FILTER (listing = 'entry') AS old_duns,
        max(confidence_code) FILTER (listing = 'entry') AS old_confidence,
        max(duns) FILTER (listing = 'updated') AS new_duns,
        max(confidence_code) FILTER (listing = 'updated') AS new_confidence
    FROM scores
    WHERE side = 'record' AND place = 1 AND confidence_code >= 5
    GROUP BY id
)
WHERE old_duns IS DISTINCT FROM new_duns
