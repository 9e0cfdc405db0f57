-- uses: usable, data_block_upsert
SELECT duns, block_id, payload, fetched_at, NULL::INTEGER AS http_status,
    payload IS NOT NULL AS answered
FROM (
    SELECT duns, unnest(['companyinfo_L2_v1', 'financials_L1_v1', 'hierarchy_L1_v1']) AS block_id
    FROM (SELECT DISTINCT duns FROM usable WHERE confidence_code >= 5 AND duns IS NOT NULL)
)
LEFT JOIN data_block_upsert USING (duns, block_id)
