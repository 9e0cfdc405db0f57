-- uses: watchlist_membership_periods
WITH days AS (
    SELECT reg_id, (instant AT TIME ZONE 'UTC')::DATE AS change_date,
        count(*) FILTER (bound = 'valid_from') AS joined,
        count(*) FILTER (bound = 'valid_to') AS departed
    FROM watchlist_membership_periods UNPIVOT (instant FOR bound IN (valid_from, valid_to))
    GROUP BY ALL
)
SELECT *,
    (SELECT count(*) FROM watchlist_members AS m WHERE m.reg_id = days.reg_id)
    + sum(joined - departed) OVER (PARTITION BY reg_id ORDER BY change_date)::BIGINT AS members
FROM days
