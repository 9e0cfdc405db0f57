-- uses: recorded_responses as match_responses, adv_match_and_cleanse
SELECT * FROM adv_match_and_cleanse
