-- uses: decode_match_codes
WITH decoded AS (SELECT DISTINCT * FROM decode_match_codes)
SELECT component, code, count(*) AS candidates, count(*) FILTER (confidenceCode >= 5) AS accepted,
    count(*) / (SELECT count(*) FROM decoded) AS share
FROM (UNPIVOT decoded ON COLUMNS('^(MG|MDP)_') INTO NAME component VALUE code)
GROUP BY component, code
