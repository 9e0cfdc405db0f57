-- uses: usable
SELECT response_id, candidate_no, requested_at, DATE '2024-01-31' AS update_date FROM usable
