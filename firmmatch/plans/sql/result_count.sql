-- uses: usable
SELECT count(*) AS result_rows, count(*) FILTER (confidence_code >= 5) AS accepted_rows FROM usable
