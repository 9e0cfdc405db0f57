SELECT * FROM company_directory ANTI JOIN directory_updates USING (duns)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, is_delete, changed_at)
FROM directory_updates
QUALIFY row_number() OVER (PARTITION BY duns ORDER BY changed_at DESC, update_id DESC) = 1
    AND NOT is_delete
