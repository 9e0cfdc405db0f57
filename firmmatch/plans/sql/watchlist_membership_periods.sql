-- uses: valid_requests
WITH effective AS (
    SELECT *
    FROM (FROM valid_requests UNION ALL BY NAME SELECT *, false AS is_delete FROM watchlist_members)
    QUALIFY is_delete != lag(is_delete, 1, true)
        OVER (PARTITION BY reg_id, duns ORDER BY requested_at NULLS FIRST, seq)
)
SELECT reg_id, duns, (count(*) FILTER (NOT is_delete) OVER history)::INTEGER AS period_no,
    requested_at AS valid_from, lead(requested_at) OVER history AS valid_to
FROM effective
WINDOW history AS (PARTITION BY reg_id, duns ORDER BY requested_at NULLS FIRST, seq)
QUALIFY NOT is_delete
