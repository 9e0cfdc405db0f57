-- uses: usable
WITH calls AS (
    SELECT duns, call_id, reply_json, try_cast(reply_json AS JSON) AS reply
    FROM watchlist_replies
    WHERE reg_id = 'wl_suppliers'
    QUALIFY row_number() OVER (PARTITION BY duns ORDER BY replied_at DESC, call_id DESC) = 1
)
SELECT 'wl_suppliers' AS reg_id, duns, reply_json,
    CASE WHEN call_id IS NULL THEN 'unanswered'
         WHEN (reply -> '$.error.errorCode')::VARCHAR = '"21012"' THEN 'already_registered'
         WHEN (reply -> '$.information.code')::VARCHAR = '"21113"' THEN 'added'
         ELSE 'failed' END AS outcome
FROM (SELECT DISTINCT duns FROM usable WHERE confidence_code >= 5 AND trim(duns, ' ') != '')
LEFT JOIN calls USING (duns)
