-- uses: recorded_responses
SELECT DISTINCT asked.source_id, asked.name, asked.streetaddress, asked.city,
    asked.state, asked.postal_code, asked.country, response_json, requested_at, record_id,
    NULL::INTEGER AS http_status, response_id IS NOT NULL AS answered
FROM company_records asked
LEFT JOIN recorded_responses ON response_id = record_id
