-- uses: matched_companies, watchlist_export
SELECT 'wl_suppliers' AS reg_id, duns, false AS is_delete, accounts
FROM matched_companies ANTI JOIN watchlist_export USING (duns)
UNION ALL
SELECT reg_id, duns, true, 0 FROM watchlist_export ANTI JOIN matched_companies USING (duns)
