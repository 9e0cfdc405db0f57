-- The latest decision on each reviewed candidate.
SELECT response_id, duns, is_match AS verdict
FROM match_reviews
WHERE is_match IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY response_id, duns ORDER BY reviewed_at DESC, review_id DESC) = 1
