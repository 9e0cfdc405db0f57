-- uses: standardized
WITH RECURSIVE entries AS (
    SELECT * FROM standardized JOIN company_directory USING (duns) WHERE side = 'entry'
), registered AS (
    SELECT duns, std_country, unnest(registration_numbers) AS number FROM entries
), links AS (
    SELECT a.duns, b.duns AS other
    FROM entries AS a JOIN entries AS b USING (std_country, std_name, street_number, std_postcode)
    UNION
    SELECT a.duns, b.duns
    FROM registered AS a JOIN registered AS b USING (std_country, number)
    WHERE number != ''
), reached AS (
    SELECT duns, duns AS other FROM company_directory
    UNION
    SELECT reached.duns, links.other FROM reached JOIN links ON links.duns = reached.other
)
SELECT duns, min(other) AS cluster_duns, count(*) AS cluster_size FROM reached GROUP BY duns
