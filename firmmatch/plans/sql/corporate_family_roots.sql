-- uses: ancestors, company_profiles
SELECT ancestors.duns,
    max(ancestor) FILTER (coalesce(parent_duns, ancestor) = ancestor) AS root_duns,
    if(root_duns IS NULL, NULL, count(*) - 1)::INTEGER AS depth,
    root_duns IS NULL AS circular
FROM ancestors LEFT JOIN company_profiles ON company_profiles.duns = ancestor
GROUP BY ancestors.duns
