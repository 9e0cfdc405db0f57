-- The watchlist requests of which neither id is blank.
SELECT * FROM watchlist_requests WHERE trim(reg_id, ' ') != '' AND trim(duns, ' ') != ''
