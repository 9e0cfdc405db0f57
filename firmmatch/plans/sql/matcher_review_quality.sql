-- uses: verdicts, reply_countries, scores
SELECT std_country AS country, count(*) FILTER (verdict) AS confirmed,
    count(place) FILTER (verdict) AS reachable,
    count(*) FILTER (verdict AND place = 1 AND confidence_code >= 5) AS true_accepts,
    count(*) FILTER (NOT verdict AND place = 1 AND confidence_code >= 5) AS false_accepts,
    true_accepts / nullif(true_accepts + false_accepts, 0) AS match_precision,
    true_accepts / nullif(confirmed, 0) AS match_recall
FROM verdicts
JOIN reply_countries USING (response_id)
SEMI JOIN company_directory USING (duns)
LEFT JOIN (SELECT id AS response_id, * FROM scores WHERE side = 'reply') USING (response_id, duns)
GROUP BY std_country
