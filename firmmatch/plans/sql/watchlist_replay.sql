-- uses: watchlist_membership_periods
SELECT reg_id, duns, valid_from AS member_since
FROM watchlist_membership_periods
WHERE valid_to IS NULL
