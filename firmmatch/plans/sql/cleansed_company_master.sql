-- uses: latest_records, current_matches
WITH listed AS (
    SELECT source_id, true AS cleansed, entry.* EXCLUDE (registration_numbers), records
    FROM latest_records
    JOIN current_matches USING (source_id)
    JOIN company_directory AS entry ON entry.duns = current_matches.duns
)
SELECT * FROM listed
UNION ALL
SELECT source_id, false, NULL, name, streetaddress, city, state, postal_code, country, NULL, records
FROM latest_records ANTI JOIN listed USING (source_id)
