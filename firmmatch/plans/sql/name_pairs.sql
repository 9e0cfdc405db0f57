-- Every submitted name beside every different listed name of its country.
-- uses: standardized
WITH names AS (
    SELECT side, std_country AS country, std_name AS name, count(*) AS holders
    FROM standardized
    GROUP BY ALL
)
SELECT country, asked.name AS record_name, listed.name AS directory_name,
    asked.holders AS records, listed.holders AS entries
FROM names AS asked JOIN names AS listed USING (country)
WHERE asked.side = 'record' AND listed.side = 'entry' AND asked.name != listed.name
