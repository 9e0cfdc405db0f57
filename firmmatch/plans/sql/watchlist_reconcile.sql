WITH answered AS (
    SELECT reg_id, duns, count(DISTINCT call_id) AS calls,
        bool_or((try_cast(reply_json AS JSON) -> '$.error.errorCode')::VARCHAR = '"21012"'
            OR (try_cast(reply_json AS JSON) -> '$.information.code')::VARCHAR = '"21113"') AS done,
        last(call_id ORDER BY replied_at, call_id) AS last_call_id,
        max(replied_at) AS last_replied_at
    FROM watchlist_replies
    GROUP BY reg_id, duns
)
SELECT reg_id, duns,
    CASE WHEN calls IS NULL THEN 'never_sent'
         WHEN done IS NOT TRUE THEN 'failed'
         WHEN listed IS NULL THEN 'unrecorded' END AS finding,
    listed IS NOT NULL AS is_member, coalesce(calls, 0) AS calls, last_call_id, last_replied_at
FROM answered
FULL JOIN (SELECT DISTINCT reg_id, duns, true AS listed FROM watchlist_members) USING (reg_id, duns)
WHERE finding IS NOT NULL AND trim(reg_id, ' ') != '' AND trim(duns, ' ') != ''
