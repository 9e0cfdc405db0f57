SELECT reg_id, duns FROM watchlist_members WHERE reg_id = 'wl_suppliers'
