-- Every match key of every company.
-- uses: standardized
SELECT * FROM (
    SELECT side, id, duns, std_country AS country,
        unnest(['name', 'postcode', 'city_name']) AS key_kind,
        unnest([std_name, std_postcode, std_city || '|' || std_name[:4]]) AS key_value
    FROM standardized
)
WHERE country IS NOT NULL AND key_value IS NOT NULL
