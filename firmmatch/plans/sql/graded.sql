-- The usable candidates with the standard result columns.
-- uses: usable as gradable, grading
SELECT * FROM grading
