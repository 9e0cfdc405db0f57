-- uses: answers
WITH marked AS (
    SELECT requested_at, response_id,
        epoch_us(requested_at)
        - lag(epoch_us(requested_at)) OVER (ORDER BY requested_at, response_id) AS pause
    FROM answers
    WHERE outcome = 'failed'
), numbered AS (
    SELECT *,
        count(*) FILTER (pause >= 1800000000) OVER (ORDER BY requested_at, response_id) AS burst
    FROM marked
)
SELECT min(requested_at) AS first_at, max(requested_at) AS last_at, count(*) AS failures
FROM numbered
GROUP BY burst
HAVING failures >= 3
