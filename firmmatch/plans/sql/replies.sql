-- Every stored reply with its candidates and its status.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(response_json) THEN response_json::JSON END AS document
    FROM match_responses
), parsed AS (
    SELECT * EXCLUDE (response_json, document),
        json_type(document) IS DISTINCT FROM 'OBJECT'
        OR list_contains(
            json_type(document, '$.matchCandidates[*].matchQualityInformation.confidenceCode')
            || json_type(document, '$.matchCandidates[*].matchQualityInformation.nameMatchScore')
            || json_type(
                document, '$.matchCandidates[*].matchQualityInformation.matchGradeComponentsCount'),
            'VARCHAR') AS malformed,
        document ->> '$.error.errorCode' AS stated_error,
        coalesce(from_json(document -> '$.matchCandidates', '[{
            "organization": {
                "duns": "VARCHAR", "primaryName": "VARCHAR", "registrationNumbers": ["VARCHAR"],
                "primaryAddress": {
                    "streetAddress": {"line1": "VARCHAR"}, "addressLocality": {"name": "VARCHAR"},
                    "addressCountry": {"isoAlpha2Code": "VARCHAR"}, "postalCode": "VARCHAR"},
                "dunsControlStatus": {"operatingStatus": {"description": "VARCHAR"}}},
            "matchQualityInformation": {
                "confidenceCode": "INTEGER", "nameMatchScore": "DOUBLE", "matchGrade": "VARCHAR",
                "matchGradeComponentsCount": "INTEGER", "matchDataProfile": "VARCHAR",
                "matchGradeComponents": ["JSON"], "matchDataProfileComponents": ["JSON"]}}]'),
            []) AS found
    FROM documents
)
SELECT * EXCLUDE (malformed, stated_error),
    CASE WHEN malformed THEN 'malformed'
         WHEN len(found) = 0 THEN 'no_candidates'
         WHEN len(list_filter(found, lambda c: c.organization.primaryAddress IS NULL
                              OR c.matchQualityInformation.confidenceCode IS NULL)) > 0
         THEN 'invalid_candidate'
         ELSE 'ok' END AS status,
    CASE WHEN NOT malformed THEN len(found)::INTEGER END AS candidate_count,
    CASE WHEN NOT malformed THEN stated_error END AS error_code
FROM parsed
