-- Each account's latest match.
-- uses: matches
SELECT * FROM matches
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY requested_at DESC, response_id DESC) = 1
