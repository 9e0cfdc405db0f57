-- Every record with the latest stored reply to its six fields, in the shape of the stored replies.
SELECT record_id AS response_id, asked.source_id, stored.* EXCLUDE (response_id, source_id)
FROM company_records asked
JOIN (
    SELECT * FROM main.match_responses
    QUALIFY row_number() OVER (
        PARTITION BY name, streetaddress, city, state, postal_code, country
        ORDER BY requested_at DESC, response_id DESC) = 1
) stored
ON [asked.name, asked.streetaddress, asked.city, asked.state, asked.postal_code, asked.country]
    IS NOT DISTINCT FROM
    [stored.name, stored.streetaddress, stored.city, stored.state, stored.postal_code, stored.country]
