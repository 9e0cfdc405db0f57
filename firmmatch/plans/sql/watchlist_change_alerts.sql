-- uses: watchlist_membership_periods
WITH states AS (
    SELECT DISTINCT duns, update_id, changed_at,
        if(is_delete, NULL, [name, streetaddress, city, state, postal_code, country, status])
            AS entry
    FROM (FROM directory_updates UNION ALL BY NAME FROM company_directory)
), changes AS (
    SELECT *,
        lag(entry) OVER (PARTITION BY duns ORDER BY changed_at NULLS FIRST, update_id) AS former
    FROM states
    QUALIFY update_id IS NOT NULL AND entry IS DISTINCT FROM former
)
SELECT reg_id, update_id, duns, changed_at,
    CASE WHEN former IS NULL THEN 'created' WHEN entry IS NULL THEN 'deleted' ELSE 'changed' END
        AS change_kind,
    CASE WHEN change_kind = 'changed' THEN array_to_string(list_filter(
        ['name', 'streetaddress', 'city', 'state', 'postal_code', 'country', 'status'],
        lambda field, i: entry[i] IS DISTINCT FROM former[i]), ',') END AS changed_fields
FROM changes JOIN watchlist_membership_periods USING (duns)
WHERE coalesce(valid_from <= changed_at, true) AND coalesce(changed_at < valid_to, true)
