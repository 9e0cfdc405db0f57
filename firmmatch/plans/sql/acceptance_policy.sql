-- uses: judged
WITH early AS (
    SELECT response_id, duns, last(is_match ORDER BY reviewed_at, review_id) AS early_verdict
    FROM match_reviews
    WHERE is_match IS NOT NULL AND epoch(reviewed_at) < epoch(DATE '2023-12-01')
    GROUP BY response_id, duns
), cases AS (
    SELECT grade, confidence_code, verdict, early_verdict, unnest([5, 10, 20]) AS max_false_percent
    FROM judged LEFT JOIN early USING (response_id, duns)
), trials AS (
    SELECT grade, max_false_percent, threshold, max_false_percent / 100 AS rate,
        count(early_verdict) AS n, count(*) FILTER (NOT early_verdict) AS f
    FROM cases JOIN range(1, 11) AS thresholds(threshold) ON confidence_code >= threshold
    GROUP BY ALL
), passing AS (
    SELECT grade, max_false_percent, threshold
    FROM (SELECT *, unnest(range(f + 1)) AS k FROM trials)
    GROUP BY ALL
    HAVING sum(exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)
                   + k * ln(rate) + (n - k) * ln(1 - rate))) <= 0.005
)
SELECT grade, max_false_percent, lowest::INTEGER AS minimum_confidence, count(*) AS candidates,
    count(*) FILTER (confidence_code >= lowest) AS accepted,
    count(verdict) FILTER (confidence_code >= lowest AND early_verdict IS NULL) AS later_reviewed,
    count(*) FILTER (confidence_code >= lowest AND early_verdict IS NULL AND NOT verdict)
        AS later_false
FROM cases
LEFT JOIN (SELECT grade, max_false_percent, min(threshold) AS lowest FROM passing GROUP BY ALL)
    USING (grade, max_false_percent)
GROUP BY grade, max_false_percent, lowest
