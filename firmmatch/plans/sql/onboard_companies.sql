-- uses: latest_records, match_companies, company_payloads, watchlist_export
SELECT source_id, record_id, duns, confidence_code, companyinfo,
    CASE WHEN duns IS NULL THEN 'unmatched'
         WHEN reg_id IS NULL AND source_id = min(source_id) OVER (PARTITION BY duns) THEN 'added'
         ELSE 'already_registered' END AS outcome
FROM latest_records
LEFT JOIN (
    SELECT DISTINCT record_id, match_duns AS duns, confidence_code
    FROM match_companies
    WHERE accepted
) USING (record_id)
LEFT JOIN company_payloads USING (duns)
LEFT JOIN watchlist_export USING (duns)
