-- uses: replies
SELECT (requested_at AT TIME ZONE 'UTC')::DATE AS update_date,
    count(*) AS input_rows,
    count(*) FILTER (status = 'malformed') AS malformed,
    count(*) FILTER (status = 'no_candidates') AS no_candidates,
    count(*) FILTER (status = 'invalid_candidate') AS invalid_candidate,
    count(*) FILTER (status = 'ok') AS ok,
    sum(if(status = 'ok', candidate_count, 0))::BIGINT AS result_rows,
    sum(if(status = 'ok',
           len(list_filter(found, lambda c: c.matchQualityInformation.confidenceCode >= 5)),
           0))::BIGINT AS accepted_rows
FROM replies
GROUP BY ALL
