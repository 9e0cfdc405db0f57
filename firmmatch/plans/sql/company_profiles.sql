-- uses: company_payloads
SELECT duns,
    try_cast(companyinfo AS JSON) ->> 'industryCode' AS industry_code,
    (try_cast(companyinfo AS JSON) ->> 'employees')::BIGINT AS employees,
    (try_cast(companyinfo AS JSON) ->> 'startYear')::INTEGER AS start_year,
    (try_cast(financials AS JSON) ->> 'revenueUsd')::BIGINT AS revenue_usd,
    (try_cast(financials AS JSON) ->> 'riskClass')::INTEGER AS risk_class,
    try_cast(hierarchy AS JSON) ->> 'parentDuns' AS parent_duns,
    json_array_length(try_cast(filings AS JSON), 'filings')::INTEGER AS filing_count
FROM company_payloads
