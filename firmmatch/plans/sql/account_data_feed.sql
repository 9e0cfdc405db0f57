-- The first run, to which every matched account is new.
-- uses: current_matches, company_payloads
SELECT DATE '2024-01-31' AS update_date, source_id, duns, NULL::VARCHAR AS previous_duns,
    'new' AS change_kind, companyinfo, financials, hierarchy
FROM current_matches LEFT JOIN company_payloads USING (duns)
