-- uses: latest_records, answers
SELECT source_id, record_id, response_id,
    CASE WHEN response_id IS NULL THEN 'never_sent'
         WHEN [r.name, r.streetaddress, r.city, r.state, r.postal_code, r.country]
              IS DISTINCT FROM [s.name, s.streetaddress, s.city, s.state, s.postal_code, s.country]
         THEN 'changed'
         WHEN status IN ('malformed', 'invalid_candidate') OR error_code IS NOT NULL THEN 'failed'
         WHEN requested_at < TIMESTAMPTZ '2023-11-02 00:00:00+00' THEN 'expired' END AS reason
FROM latest_records AS r
LEFT JOIN (
    SELECT * FROM answers
    QUALIFY row_number()
        OVER (PARTITION BY source_id ORDER BY requested_at DESC, response_id DESC) = 1
) AS s USING (source_id)
WHERE reason IS NOT NULL
