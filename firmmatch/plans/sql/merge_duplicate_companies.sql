-- uses: directory_duplicate_clusters, current_matches
WITH merged AS (
    SELECT cluster_duns, count(*) AS entries,
        flatten(list(coalesce(registration_numbers, []))) AS numbers
    FROM company_directory JOIN directory_duplicate_clusters USING (duns)
    GROUP BY cluster_duns
), matched AS (
    SELECT cluster_duns, count(*) AS accounts
    FROM current_matches JOIN directory_duplicate_clusters USING (duns)
    GROUP BY cluster_duns
), watched AS (
    SELECT cluster_duns, count(DISTINCT reg_id) AS lists
    FROM watchlist_members JOIN directory_duplicate_clusters USING (duns)
    GROUP BY cluster_duns
)
SELECT duns, name, streetaddress, city, state, postal_code, country, status,
    list_sort(list_distinct(list_filter(numbers, lambda n: n != ''))) AS registration_numbers,
    entries, coalesce(accounts, 0) AS accounts, coalesce(lists, 0) AS watchlists
FROM merged
LEFT JOIN matched USING (cluster_duns)
LEFT JOIN watched USING (cluster_duns)
JOIN company_directory ON duns = cluster_duns
