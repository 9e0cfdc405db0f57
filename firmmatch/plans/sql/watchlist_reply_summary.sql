WITH calls AS (
    SELECT DISTINCT call_id, reg_id,
        CASE WHEN (try_cast(reply_json AS JSON) -> '$.error.errorCode')::VARCHAR = '"21012"'
             THEN 'already_registered'
             WHEN (try_cast(reply_json AS JSON) -> '$.information.code')::VARCHAR = '"21113"'
             THEN 'added' END AS outcome
    FROM watchlist_replies
)
SELECT reg_id, count(*) FILTER (outcome = 'added') AS added,
    count(*) FILTER (outcome = 'already_registered') AS already_registered,
    count(outcome) AS processed, count(*) - count(outcome) AS failed
FROM calls
GROUP BY reg_id
