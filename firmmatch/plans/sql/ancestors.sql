-- Each profiled company with itself and every company above it.
-- uses: company_profiles
WITH RECURSIVE above AS (
    SELECT duns, duns AS ancestor FROM company_profiles
    UNION
    SELECT above.duns, parent_duns
    FROM above JOIN company_profiles ON company_profiles.duns = ancestor
    WHERE parent_duns IS NOT NULL
)
SELECT * FROM above
