-- uses: replies
WITH sightings AS (
    SELECT requested_at, response_id, unnest(found).organization AS company,
        generate_subscripts(found, 1) AS place
    FROM replies
    WHERE status = 'ok'
), sighted AS (
    SELECT duns, max(requested_at) AS last_seen_at,
        arg_max(COLUMNS(* EXCLUDE (duns, requested_at, recency)), recency)
    FROM (
        SELECT company.duns, requested_at,
            row_number() OVER (ORDER BY requested_at, response_id, place DESC) AS recency,
            company.primaryName AS name,
            company.primaryAddress.streetAddress.line1 AS streetaddress,
            company.primaryAddress.addressLocality.name AS city,
            company.primaryAddress.postalCode AS postal_code,
            company.primaryAddress.addressCountry.isoAlpha2Code AS country,
            company.dunsControlStatus.operatingStatus.description AS status,
            company.registrationNumbers AS registration_numbers
        FROM sightings
        WHERE trim(company.duns, ' ') != ''
    )
    GROUP BY duns
)
SELECT company_directory.*, 'directory' AS origin, last_seen_at
FROM company_directory LEFT JOIN sighted USING (duns)
UNION ALL BY NAME
SELECT *, 'replies' AS origin FROM sighted ANTI JOIN company_directory USING (duns)
