-- Everything that has the six fields: records, sent inquiries, entries and updated entries.
-- uses: directory_upsert
SELECT DISTINCT side, id, duns, source_id, name, streetaddress, city, state, postal_code, country
FROM (
    SELECT 'record' AS side, record_id AS id, * FROM company_records
    UNION ALL BY NAME SELECT 'reply' AS side, response_id AS id, * FROM match_responses
    UNION ALL BY NAME SELECT 'entry' AS side, * FROM company_directory
    UNION ALL BY NAME SELECT 'updated' AS side, * FROM directory_upsert
)
