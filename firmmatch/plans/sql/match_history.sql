-- uses: matches
WITH marked AS (
    SELECT *, duns IS DISTINCT FROM
        lag(duns) OVER (PARTITION BY source_id ORDER BY requested_at, response_id) AS opens
    FROM matches
), numbered AS (
    SELECT *, sum(opens::INTEGER)
        OVER (PARTITION BY source_id ORDER BY requested_at, response_id)::INTEGER AS period_no
    FROM marked
)
SELECT source_id, period_no, duns, min(requested_at) AS valid_from,
    lead(min(requested_at)) OVER (PARTITION BY source_id ORDER BY period_no) AS valid_to,
    count(*) AS replies
FROM numbered
GROUP BY source_id, period_no, duns
