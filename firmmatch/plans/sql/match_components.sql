-- uses: usable
SELECT DISTINCT response_id, candidate_no, kind, element_no::INTEGER AS element_no,
    element ->> 'componentType' AS component_type, element ->> value_key AS component_value
FROM (
    SELECT response_id, candidate_no, 'grade' AS kind, 'componentRating' AS value_key,
        unnest(grade_components) AS element, generate_subscripts(grade_components, 1) AS element_no
    FROM usable
    UNION ALL
    SELECT response_id, candidate_no, 'profile', 'componentValue',
        unnest(profile_components), generate_subscripts(profile_components, 1)
    FROM usable
)
