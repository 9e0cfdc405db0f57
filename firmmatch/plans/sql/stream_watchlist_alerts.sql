SELECT DISTINCT reg_id, update_id, duns, if(is_delete, 'deleted', 'not_active') AS alert, status,
    changed_at
FROM directory_updates JOIN watchlist_members USING (duns)
WHERE is_delete OR status != 'Active'
