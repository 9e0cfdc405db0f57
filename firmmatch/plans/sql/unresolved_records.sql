-- uses: score_candidates, standardized
WITH leaders AS (
    SELECT record_id, max(confidence_code) AS best_confidence, count(*) AS tied
    FROM (
        SELECT * FROM score_candidates
        QUALIFY rank() OVER (
            PARTITION BY record_id ORDER BY confidence_code DESC, name_score DESC) = 1
    )
    GROUP BY record_id
)
SELECT id AS record_id, source_id,
    CASE WHEN std_country IS NULL THEN 'no_country' WHEN tied IS NULL THEN 'no_candidate'
         WHEN best_confidence < 5 THEN 'low_confidence' WHEN tied > 1 THEN 'ambiguous'
    END AS reason,
    best_confidence, coalesce(tied, 0) AS tied_entries
FROM standardized LEFT JOIN leaders ON leaders.record_id = id
WHERE side = 'record' AND reason IS NOT NULL
