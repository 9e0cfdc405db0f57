-- Every candidate of a well-formed reply, flat, beside its input.
-- uses: replies
SELECT * EXCLUDE (c),
    c.organization.duns AS duns,
    c.organization.primaryName AS match_name,
    c.organization.primaryAddress.streetAddress.line1 AS match_streetaddress,
    c.organization.primaryAddress.addressLocality.name AS match_city,
    c.organization.primaryAddress.addressCountry.isoAlpha2Code AS match_country,
    c.organization.primaryAddress.postalCode AS match_postal_code,
    c.organization.dunsControlStatus.operatingStatus.description AS match_status,
    len(c.organization.registrationNumbers)::INTEGER AS registration_count,
    c.matchQualityInformation.confidenceCode AS confidence_code,
    c.matchQualityInformation.nameMatchScore AS name_score,
    c.matchQualityInformation.matchGrade AS match_grade,
    c.matchQualityInformation.matchGradeComponentsCount AS component_count,
    c.matchQualityInformation.matchDataProfile AS data_profile,
    c.matchQualityInformation.matchGradeComponents AS grade_components,
    c.matchQualityInformation.matchDataProfileComponents AS profile_components
FROM (
    SELECT * EXCLUDE (found), unnest(found) AS c,
        generate_subscripts(found, 1)::INTEGER AS candidate_no
    FROM replies
    WHERE status != 'malformed'
)
