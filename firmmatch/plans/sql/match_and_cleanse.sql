-- uses: adv_match_and_cleanse
SELECT update_date, accepted, COLUMNS('^(input|match)_') FROM adv_match_and_cleanse
UNION ALL BY NAME
SELECT * FROM adv_match_and_cleanse WHERE false
