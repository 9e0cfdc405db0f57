-- uses: answers
SELECT record_id, response_id, duns, confidence_code
FROM company_records AS r
LEFT JOIN (SELECT * FROM answers WHERE status = 'ok') AS s
    ON [r.name, r.streetaddress, r.city, r.state, r.postal_code, r.country]
       IS NOT DISTINCT FROM [s.name, s.streetaddress, s.city, s.state, s.postal_code, s.country]
    AND epoch_us(requested_at) <= epoch_us(submitted_at)
    AND epoch_us(requested_at) >= epoch_us(submitted_at) - 720 * 3600000000
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY requested_at DESC, response_id DESC) = 1
