-- Records with the entries, updated or not, that share a match key with them, however many hold it.
-- uses: match_keys
SELECT asked.side, asked.id, listed.side AS listing, listed.duns,
    bool_or(key_kind = 'name') AS by_name, bool_or(key_kind = 'postcode') AS by_postcode,
    bool_or(key_kind = 'city_name') AS by_city_name
FROM (SELECT * FROM match_keys WHERE side = 'record') AS asked
JOIN (SELECT * FROM match_keys WHERE side IN ('entry', 'updated')) AS listed
    USING (country, key_kind, key_value)
GROUP BY ALL
