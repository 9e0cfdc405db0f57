-- uses: candidates
SELECT DISTINCT response_id, candidate_no, duns, match_name AS primary_name,
    match_streetaddress AS street, match_city AS city, match_country AS country,
    match_postal_code AS postal_code, match_status AS operating_status, registration_count,
    confidence_code, name_score, match_grade, component_count, data_profile
FROM candidates
