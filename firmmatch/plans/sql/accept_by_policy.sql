-- uses: adv_match_and_cleanse, acceptance_policy
SELECT result.* REPLACE ((confidenceCode >= minimum_confidence) IS TRUE AS accepted)
FROM adv_match_and_cleanse AS result
LEFT JOIN acceptance_policy ON grade = customMatchGrade AND max_false_percent = 20
