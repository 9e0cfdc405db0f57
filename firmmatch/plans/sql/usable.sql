-- The candidates of the replies that are ok.
-- uses: candidates
SELECT * FROM candidates WHERE status = 'ok'
