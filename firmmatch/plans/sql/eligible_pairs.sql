-- Every record with each entry of its country, or with all if no entry has that country. Pairs of
-- names that are too unlike to be accepted are left out.
-- uses: standardized
WITH entries AS (SELECT * FROM standardized WHERE side = 'entry'), records AS (
    SELECT *, (std_country IN (SELECT std_country FROM entries)) IS TRUE AS known_country
    FROM standardized
    WHERE side = 'record'
), names AS (
    SELECT a, b
    FROM (SELECT DISTINCT std_name AS a FROM records), (SELECT DISTINCT std_name AS b FROM entries)
    WHERE 10 * levenshtein(regexp_replace(a, '[^ -Z]', '?', 'g'),
                           regexp_replace(b, '[^ -Z]', '?', 'g'))
          <= 3 * greatest(length(a), length(b))
)
SELECT records.side, records.id, entries.side AS listing, entries.duns,
    a = b AS by_name, NULL AS by_postcode, NULL AS by_city_name
FROM records JOIN names ON a = records.std_name JOIN entries ON b = entries.std_name
WHERE NOT known_country OR records.std_country = entries.std_country
