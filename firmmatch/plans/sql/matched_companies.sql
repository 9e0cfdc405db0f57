-- The companies behind the current matches.
-- uses: current_matches
SELECT duns, count(*) AS accounts FROM current_matches GROUP BY duns
