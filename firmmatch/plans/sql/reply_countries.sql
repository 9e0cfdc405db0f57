-- The standardized country of each sent inquiry.
-- uses: standardized
SELECT id AS response_id, std_country FROM standardized WHERE side = 'reply'
