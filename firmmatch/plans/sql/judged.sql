-- Each usable candidate once, with its verdict or null.
-- uses: distinct_candidates, verdicts
SELECT * FROM distinct_candidates LEFT JOIN verdicts USING (response_id, duns)
