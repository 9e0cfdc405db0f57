-- uses: usable
SELECT if(confidence_code >= 5, 'accepted', 'rejected') AS destination, response_id, candidate_no,
    source_id AS input_id, duns AS match_duns, confidence_code
FROM usable
