-- uses: system_accounts as companies, uncapped_pairs as pairs, scores
WITH RECURSIVE ordered AS MATERIALIZED (
    SELECT id AS left_source_id, duns::BIGINT AS right_source_id, confidence_code, name_score,
        row_number() OVER (ORDER BY confidence_code DESC, name_score DESC, id, duns::BIGINT) AS turn
    FROM scores
    WHERE confidence_code >= 5
), walk(turn, linked, lefts, rights) AS (
    SELECT 0::BIGINT, false, []::BIGINT[], []::BIGINT[]
    UNION ALL
    SELECT ordered.turn, NOT (left_source_id IN lefts OR right_source_id IN rights) AS both_free,
        if(both_free, list_append(lefts, left_source_id), lefts),
        if(both_free, list_append(rights, right_source_id), rights)
    FROM walk JOIN ordered ON ordered.turn = walk.turn + 1
)
SELECT left_source_id, right_source_id, confidence_code, name_score
FROM (SELECT ordered.* FROM ordered JOIN walk USING (turn) WHERE linked)
FULL JOIN (SELECT id AS left_source_id FROM companies WHERE side = 'record') USING (left_source_id)
FULL JOIN (SELECT id AS right_source_id FROM companies WHERE side = 'entry') USING (right_source_id)
