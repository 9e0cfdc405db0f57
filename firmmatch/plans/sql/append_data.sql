-- uses: usable, company_payloads
SELECT DATE '2024-01-31' AS update_date, duns, companyinfo, financials, hierarchy
FROM usable LEFT JOIN company_payloads USING (duns)
