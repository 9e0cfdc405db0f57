-- uses: answers, reply_countries, scores
WITH compared AS (
    SELECT std_country, source_id, if(outcome = 'accepted', answers.duns, NULL) AS theirs,
        best.duns AS ours
    FROM answers
    JOIN reply_countries USING (response_id)
    LEFT JOIN (FROM scores WHERE side = 'reply' AND place = 1 AND confidence_code >= 5) AS best
        ON id = response_id
    WHERE outcome != 'failed'
)
SELECT std_country AS country,
    CASE WHEN theirs IS NULL THEN if(ours IS NULL, 'neither', 'local_only')
         WHEN ours IS NULL THEN 'service_only'
         ELSE if(ours = theirs, 'same', 'different') END AS outcome,
    count(*) AS replies, count(DISTINCT source_id) AS accounts
FROM compared
GROUP BY ALL
