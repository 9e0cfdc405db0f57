-- uses: match_companies
SELECT DISTINCT record_id, source_id, match_duns, confidence_code, accepted FROM match_companies
