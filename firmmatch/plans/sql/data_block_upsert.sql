SELECT duns, block_id, payload, fetch_id, fetched_at
FROM data_blocks
WHERE payload IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY duns, block_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
