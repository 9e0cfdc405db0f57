-- The accounts of two systems in the place of records and of entries, each by its latest record.
SELECT if(source_system = 'crm', 'record', 'entry') AS side, source_id AS id,
    source_id::VARCHAR AS duns, source_id, name, streetaddress, city, state, postal_code, country
FROM company_records
WHERE source_system IN ('crm', 'billing') AND source_id IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY source_system, source_id ORDER BY submitted_at DESC, record_id DESC) = 1
