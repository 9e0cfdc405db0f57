-- uses: match_and_grade_companies, company_payloads
SELECT update_date, input_id, accepted, match_duns AS duns, companyinfo, financials, hierarchy
FROM match_and_grade_companies LEFT JOIN company_payloads ON duns = match_duns
