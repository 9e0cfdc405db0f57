-- uses: standardized
WITH names AS (
    SELECT DISTINCT side, std_country AS country, std_name AS name
    FROM standardized
    WHERE side IN ('record', 'entry')
), trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY side, country, name) AS size
    FROM (
        SELECT DISTINCT side, country, name, substring(name, start, 3) AS trigram
        FROM (SELECT *, unnest(range(1, length(name) - 1)) AS start FROM names)
    )
)
SELECT country, asked.name AS record_name, listed.name AS directory_name,
    count(*) / (asked.size + listed.size - count(*)) AS jaccard
FROM trigrams AS asked JOIN trigrams AS listed USING (country, trigram)
WHERE asked.side = 'record' AND listed.side = 'entry' AND asked.name != listed.name
GROUP BY country, asked.name, listed.name, asked.size, listed.size
HAVING jaccard >= 0.7
