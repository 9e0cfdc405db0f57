SELECT record_id, source_id, name, streetaddress, city, state, postal_code, country,
    CASE WHEN NOT regexp_matches(coalesce(name, ''), '[\p{L}\p{Nd}]') THEN 'no_name'
         WHEN coalesce(trim(country, ' '), '') = '' THEN 'no_country'
         WHEN NOT regexp_full_match(country, ' *[A-Za-z]{2} *') THEN 'bad_country'
         WHEN source_id IS NULL THEN 'no_source_id' END AS problem
FROM company_records
