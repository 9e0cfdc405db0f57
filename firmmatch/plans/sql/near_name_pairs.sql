-- uses: name_pairs
WITH alphabets AS (
    -- levenshtein counts bytes, so wide characters become ASCII ones that cleaned text never has.
    SELECT *,
        coalesce(array_to_string(list_distinct(
            regexp_extract_all(record_name || directory_name, '[^ -Z]')), ''), '') AS wide,
        'abcdefghijklmnopqrstuvwxyz!"#$%&()*+,-./:;<=>?@[\]^_`{|}~' AS narrow
    FROM name_pairs
    WHERE abs(length(record_name) - length(directory_name)) <= 2
)
SELECT country, record_name, directory_name,
    levenshtein(translate(record_name, wide, narrow), translate(directory_name, wide, narrow))
        ::INTEGER AS distance,
    records, entries
FROM alphabets
WHERE distance <= 2
