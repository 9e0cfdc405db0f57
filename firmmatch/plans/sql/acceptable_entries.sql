-- All entries that a search without match keys could accept for a record; place 1 is its best.
-- uses: eligible_pairs as pairs, scores
SELECT id AS record_id, duns, country AS match_country, confidence_code, name_score, match_grade,
    place
FROM scores JOIN company_directory USING (duns)
WHERE confidence_code >= 5
