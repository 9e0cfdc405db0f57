-- uses: current_matches
SELECT source_id, duns, count(*) OVER (PARTITION BY duns) AS group_size,
    first(source_id) OVER (PARTITION BY duns ORDER BY confidence_code DESC, source_id)
        AS survivor_id,
    source_id = survivor_id AS is_survivor
FROM current_matches
QUALIFY group_size > 1
