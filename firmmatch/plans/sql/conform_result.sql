-- uses: match_and_cleanse
SELECT * FROM match_and_cleanse
