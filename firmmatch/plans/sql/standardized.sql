-- The comparable form of all companies.
-- uses: companies
WITH cleaned AS (
    SELECT side, id, duns, source_id,
        list_transform([name, streetaddress, city, state, postal_code, country], lambda text:
            nullif(trim(regexp_replace(
                upper(replace(text, 'ß', 'ss')), '[^\p{L}\p{Nd}]+', ' ', 'g')), '')) AS fields
    FROM companies
), split AS (
    SELECT *, string_split(fields[1], ' ') AS name_words,
        string_split(fields[2], ' ') AS street_words,
        list_position(list_transform(street_words, lambda w: w SIMILAR TO '[0-9]+'), true) AS place
    FROM cleaned
)
SELECT side, id, duns, source_id,
    if(len(name_words) > 1
       AND name_words[-1] IN ('LTD', 'LIMITED', 'INC', 'LLC', 'PLC', 'BV', 'GMBH', 'CORP', 'CO'),
       array_to_string(name_words[:-2], ' '), fields[1]) AS std_name,
    street_words[place] AS street_number,
    nullif(array_to_string(
        list_filter(street_words, lambda w, i: i IS DISTINCT FROM place), ' '), '') AS street_name,
    fields[3] AS std_city, fields[4] AS std_state, replace(fields[5], ' ', '') AS std_postcode,
    fields[6] AS std_country
FROM split
