-- The isotonic fit at a code is the max over first codes of the min over last codes of their share.
-- uses: judged
WITH codes AS (
    SELECT confidence_code, count(*) AS reviewed, count(*) FILTER (verdict) AS confirmed
    FROM judged
    WHERE verdict IS NOT NULL
    GROUP BY confidence_code
), spans AS (
    SELECT low.confidence_code AS low, high.confidence_code AS high,
        sum(inside.confirmed) / sum(inside.reviewed) AS share
    FROM codes AS low
    JOIN codes AS inside ON inside.confidence_code >= low.confidence_code
    JOIN codes AS high ON high.confidence_code >= inside.confidence_code
    GROUP BY ALL
)
SELECT confidence_code, reviewed, confirmed, max(lowest) AS probability
FROM (
    SELECT codes.*, low, min(share) AS lowest
    FROM codes JOIN spans ON confidence_code BETWEEN low AND high
    GROUP BY ALL
)
GROUP BY ALL
