-- The pairs with their scores and places.
-- uses: pairs, standardized
WITH compared AS (
    SELECT side, id, duns,
        [std_name, street_number, street_name, std_city, std_state, std_postcode] AS fields
    FROM standardized
), field_pairs AS (
    SELECT pairs.*, unnest(asked.fields) AS a, unnest(listed.fields) AS b,
        generate_subscripts(asked.fields, 1) AS field
    FROM pairs
    JOIN compared AS asked USING (side, id)
    JOIN compared AS listed ON listed.side = listing AND listed.duns = pairs.duns
), alphabets AS (
    -- levenshtein counts bytes, so wide characters become ASCII ones that cleaned text never has.
    SELECT a, b, greatest(length(a), length(b)) AS longer,
        coalesce(array_to_string(list_distinct(regexp_extract_all(a || b, '[^ -Z]')), ''), '')
            AS wide,
        'abcdefghijklmnopqrstuvwxyz!"#$%&()*+,-./:;<=>?@[\]^_`{|}~' AS narrow
    FROM (SELECT DISTINCT a, b FROM field_pairs WHERE a IS NOT NULL AND b IS NOT NULL)
), similarities AS (
    SELECT a, b,
        100 * (longer - levenshtein(translate(a, wide, narrow), translate(b, wide, narrow)))
            // longer AS similarity
    FROM alphabets
), rated AS (
    SELECT side, id, listing, duns, by_name,
        coalesce(max(similarity) FILTER (field = 1), 0)::DOUBLE AS name_score,
        string_agg(CASE WHEN similarity IS NULL THEN 'Z' WHEN a = b THEN 'A'
                        WHEN similarity >= 70 THEN 'B' ELSE 'F' END, '' ORDER BY field) AS letters,
        count(*) FILTER (field > 1 AND similarity >= 70) AS n
    FROM field_pairs LEFT JOIN similarities USING (a, b)
    GROUP BY side, id, listing, duns, by_name
)
SELECT *, letters[1:5] || 'ZZ' || letters[6] || 'ZZZ' AS match_grade,
    (CASE letters[1] WHEN 'A' THEN 5 + n WHEN 'B' THEN 3 + n ELSE greatest(1, n - 1) END)::INTEGER
        AS confidence_code,
    row_number() OVER (PARTITION BY side, id, listing
                       ORDER BY confidence_code DESC, name_score DESC, duns)::INTEGER AS place
FROM rated
