-- uses: adv_match_and_cleanse
SELECT * FROM adv_match_and_cleanse
