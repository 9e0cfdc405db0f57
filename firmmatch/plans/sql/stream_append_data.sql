-- uses: usable, company_payloads
SELECT DATE '2024-01-31' AS update_date, response_id, source_id, duns, companyinfo, financials
FROM usable LEFT JOIN company_payloads USING (duns)
WHERE candidate_no = 1 AND confidence_code >= 5
