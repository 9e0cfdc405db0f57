-- uses: judged
SELECT threshold::INTEGER AS minimum_confidence,
    count(*) FILTER (confidence_code >= threshold) AS accepted,
    count(DISTINCT source_id) FILTER (confidence_code >= threshold) AS accounts,
    count(*) FILTER (confidence_code >= threshold AND verdict) AS true_accepts,
    count(*) FILTER (confidence_code >= threshold AND NOT verdict) AS false_accepts,
    count(*) FILTER (confidence_code < threshold AND verdict) AS missed,
    true_accepts / nullif(true_accepts + false_accepts, 0) AS match_precision,
    true_accepts / nullif(true_accepts + missed, 0) AS match_recall
FROM range(1, 11) AS thresholds(threshold) LEFT JOIN judged ON true
GROUP BY threshold
