-- uses: data_block_upsert
SELECT duns, block_id, if(fetched_at IS NULL, 'missing', 'expired') AS reason,
    fetched_at AS last_fetched_at, count(DISTINCT reg_id) AS wanted_by
FROM watchlist_members
JOIN (SELECT reg_id, unnest(block_ids) AS block_id FROM watchlists) USING (reg_id)
LEFT JOIN data_block_upsert USING (duns, block_id)
WHERE block_id IS NOT NULL AND coalesce(fetched_at < TIMESTAMPTZ '2023-11-02 00:00:00+00', true)
GROUP BY ALL
