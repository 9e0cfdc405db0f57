-- uses: current_match_upsert, matches
SELECT source_id, response_id, matched_at, duns, first_matched_at, ever_switched
FROM current_match_upsert
JOIN (
    SELECT source_id, min(requested_at) AS first_matched_at,
        count(DISTINCT duns) > 1 AS ever_switched
    FROM matches
    GROUP BY source_id
) USING (source_id)
