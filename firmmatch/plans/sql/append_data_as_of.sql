-- uses: answers
SELECT response_id, answers.duns, requested_at, fetch_id, fetched_at, payload
FROM answers
LEFT JOIN (
    SELECT * FROM data_blocks WHERE block_id = 'financials_L1_v1' AND payload IS NOT NULL
) AS versions ON versions.duns = answers.duns AND fetched_at <= requested_at
WHERE outcome = 'accepted' AND answers.duns IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
