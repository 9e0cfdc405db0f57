-- uses: distinct_candidates
SELECT grade, confidence_code, count(*) AS candidates, count(DISTINCT duns) AS companies,
    count(*) / sum(count(*)) OVER (PARTITION BY grade) AS share_of_grade,
    avg(name_score) AS mean_name_score
FROM distinct_candidates
GROUP BY grade, confidence_code
