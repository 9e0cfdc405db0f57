-- uses: answers
WITH dated AS (
    SELECT source_id, (requested_at AT TIME ZONE 'UTC')::DATE AS day, outcome = 'accepted' AS taken
    FROM answers
), firsts AS (
    SELECT min(day) AS day FROM dated WHERE taken AND source_id IS NOT NULL GROUP BY source_id
), days AS (
    SELECT day AS request_date, count(*) AS replies, count(*) FILTER (taken) AS accepted
    FROM dated
    GROUP BY day
)
SELECT *,
    (SELECT avg(taken::INTEGER) FROM dated WHERE day BETWEEN request_date - 6 AND request_date)
        AS rate_7d,
    (SELECT count(*) FROM firsts WHERE day = request_date) AS new_accounts,
    (SELECT count(*) FROM firsts WHERE day <= request_date) AS matched_accounts
FROM days
