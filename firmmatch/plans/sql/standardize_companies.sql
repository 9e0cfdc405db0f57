-- uses: standardized
SELECT id AS record_id, * EXCLUDE (side, id, duns, source_id)
FROM standardized
WHERE side = 'record'
