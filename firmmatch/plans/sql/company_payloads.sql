-- Each company's current payloads side by side.
-- uses: data_block_upsert
SELECT duns,
    max(payload) FILTER (block_id = 'companyinfo_L2_v1') AS companyinfo,
    max(payload) FILTER (block_id = 'financials_L1_v1') AS financials,
    max(payload) FILTER (block_id = 'hierarchy_L1_v1') AS hierarchy,
    max(payload) FILTER (block_id = 'filings_L1_v1') AS filings
FROM data_block_upsert
GROUP BY duns
