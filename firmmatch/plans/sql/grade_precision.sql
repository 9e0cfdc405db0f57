-- uses: judged
WITH counted AS (
    SELECT grade, count(*) AS candidates, count(verdict) AS reviewed,
        count(*) FILTER (verdict) AS confirmed, avg(verdict::INTEGER) AS p,
        nullif(count(verdict), 0) AS n, 1.96::DOUBLE AS z
    FROM judged
    GROUP BY grade
)
SELECT grade, candidates, reviewed, confirmed, p AS match_precision,
    if(p = 0, 0, (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)))
                 / (1 + z * z / n)) AS precision_low
FROM counted
