-- uses: answers
SELECT min(response_id) AS first_response_id, name, country, count(*) AS calls,
    count(DISTINCT source_id) AS accounts, count(DISTINCT duns) AS answers,
    min(requested_at) AS first_at, max(requested_at) AS last_at
FROM answers
GROUP BY name, streetaddress, city, state, postal_code, country
HAVING calls > 1
