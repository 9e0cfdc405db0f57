-- uses: uncapped_pairs as pairs, match_and_grade_companies
SELECT * FROM match_and_grade_companies WHERE accepted
