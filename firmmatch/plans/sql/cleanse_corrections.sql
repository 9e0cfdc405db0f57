-- uses: current_matches
WITH fields AS (
    SELECT source_id,
        unnest(['name', 'streetaddress', 'city', 'postal_code', 'country']) AS field_name,
        unnest([name, streetaddress, city, postal_code, country]) AS old_value,
        unnest([match_name, match_streetaddress, match_city, match_postal_code, match_country])
            AS new_value
    FROM current_matches
), cleaned AS (
    SELECT *, list_transform([old_value, new_value], lambda text:
        nullif(trim(regexp_replace(
            upper(replace(text, 'ß', 'ss')), '[^\p{L}\p{Nd}]+', ' ', 'g')), '')) AS clean
    FROM fields
)
SELECT * EXCLUDE (clean),
    CASE WHEN clean[1] IS NULL THEN 'filled' WHEN clean[1] = clean[2] THEN 'reformatted'
         ELSE 'replaced' END AS change_kind
FROM cleaned
WHERE clean[2] IS NOT NULL AND old_value IS DISTINCT FROM new_value
