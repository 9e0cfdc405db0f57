-- uses: matched_companies, company_profiles
SELECT industry_code, risk_class, count(*) AS companies, sum(accounts)::BIGINT AS accounts,
    sum(employees)::BIGINT AS employees, sum(revenue_usd)::BIGINT AS revenue_usd
FROM matched_companies LEFT JOIN company_profiles USING (duns)
GROUP BY industry_code, risk_class
