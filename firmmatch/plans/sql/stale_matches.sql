-- uses: current_matches, directory_upsert
SELECT source_id, current_matches.duns, requested_at AS matched_at,
    CASE WHEN entry.duns IS NULL THEN 'not_listed'
         WHEN entry.status != 'Active' THEN 'not_active'
         WHEN entry.name != match_name THEN 'renamed'
         WHEN entry.streetaddress != match_streetaddress OR entry.city != match_city
              OR entry.postal_code != match_postal_code THEN 'moved' END AS reason
FROM current_matches LEFT JOIN directory_upsert AS entry ON entry.duns = current_matches.duns
WHERE reason IS NOT NULL
