-- uses: answers, reply_countries
SELECT CASE grouping(month_start, country) WHEN 0 THEN 'country' WHEN 1 THEN 'month' ELSE 'total'
    END AS grain,
    month_start, country, count(*) AS replies,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    count(*) FILTER (outcome = 'unmatched') AS unmatched,
    count(*) FILTER (outcome = 'failed') AS failed,
    accepted / count(*) AS acceptance_rate
FROM (
    SELECT date_trunc('month', requested_at AT TIME ZONE 'UTC')::DATE AS month_start,
        std_country AS country, outcome
    FROM answers JOIN reply_countries USING (response_id)
)
GROUP BY ROLLUP (month_start, country)
