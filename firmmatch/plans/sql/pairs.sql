-- Records and sent inquiries (side) with the entries, updated or not (listing), that they reach.
-- uses: match_keys
SELECT asked.side, asked.id, listed.side AS listing, listed.duns,
    bool_or(key_kind = 'name') AS by_name, bool_or(key_kind = 'postcode') AS by_postcode,
    bool_or(key_kind = 'city_name') AS by_city_name
FROM (SELECT * FROM match_keys WHERE id IS NOT NULL) AS asked
JOIN (
    SELECT * FROM match_keys WHERE id IS NULL
    QUALIFY count(*) OVER (PARTITION BY side, country, key_kind, key_value) <= 1000
) AS listed USING (country, key_kind, key_value)
WHERE asked.side = 'record' OR listed.side = 'entry'
GROUP BY ALL
