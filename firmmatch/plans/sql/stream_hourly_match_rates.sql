-- uses: answers
SELECT date_trunc('hour', requested_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS replies,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'unmatched') AS unmatched,
    count(*) FILTER (outcome = 'failed') AS failed,
    avg(confidence_code) AS mean_confidence
FROM answers
GROUP BY ALL
