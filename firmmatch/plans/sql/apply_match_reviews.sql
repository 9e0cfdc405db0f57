-- uses: usable, current_matches
WITH judged AS (
    SELECT source_id, duns, is_match, review_id, reviewed_at
    FROM match_reviews JOIN usable USING (response_id, duns)
    WHERE is_match IS NOT NULL AND source_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_id, duns ORDER BY reviewed_at DESC, review_id DESC) = 1
), approved AS (
    SELECT * FROM judged WHERE is_match
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT source_id, approved.duns, automatic.duns AS automatic_duns,
    if(approved.duns = automatic.duns, 'confirmed', 'corrected') AS outcome, review_id
FROM approved LEFT JOIN current_matches automatic USING (source_id)
UNION ALL
SELECT source_id, if(review_id IS NULL, duns, NULL), duns,
    if(review_id IS NULL, 'unreviewed', 'withdrawn'), review_id
FROM current_matches LEFT JOIN judged USING (source_id, duns)
WHERE source_id NOT IN (SELECT source_id FROM approved)
