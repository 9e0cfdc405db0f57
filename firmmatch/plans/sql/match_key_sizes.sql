-- uses: match_keys
SELECT country, key_kind, key_value, count(*) FILTER (side = 'entry') AS entries,
    count(*) FILTER (side = 'record') AS records, entries * records AS pairs,
    entries > 1000 AS too_common
FROM match_keys
GROUP BY country, key_kind, key_value
HAVING entries >= 2
