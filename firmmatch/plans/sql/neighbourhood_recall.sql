-- uses: standardized, verdicts
WITH keyed AS (
    SELECT id, duns, unnest(map_entries(MAP {
        'std_name': [std_name],
        'std_name, std_country': [std_name, std_country],
        'std_name, std_state': [std_name, std_state],
        'std_name, std_city, street_name': [std_name, std_city, street_name],
        'std_name, std_postcode, street_number': [std_name, std_postcode, street_number],
        'std_name, street_name, street_number': [std_name, street_name, street_number],
        'std_name, street_number': [std_name, street_number],
        'std_city, std_name': [std_city, std_name],
        'std_city, reverse(std_name)': [std_city, reverse(std_name)],
        'std_postcode, std_name': [std_postcode, std_name],
        'std_postcode, reverse(std_name)': [std_postcode, reverse(std_name)],
        'std_state, reverse(std_name)': [std_state, reverse(std_name)],
        'street_number, reverse(std_name)': [street_number, reverse(std_name)],
        'street_name, street_number, std_name': [street_name, street_number, std_name]
    })) AS sorted
    FROM standardized
    WHERE side IN ('reply', 'entry')
), placed AS (
    SELECT id, duns, sorted.key AS sort_order,
        count(duns) OVER (
            PARTITION BY sorted.key
            ORDER BY list_transform(sorted.value, lambda field: coalesce(field, '')),
                duns NULLS FIRST) AS place
    FROM keyed
    WHERE sorted.value[1] IS NOT NULL
), reach AS (
    SELECT response_id, verdicts.duns, verdict, orders.sort_order, window_size,
        (listed.place - asked.place BETWEEN 1 - window_size AND window_size) IS TRUE AS reached,
        count(*) FILTER (reached) OVER (PARTITION BY response_id, verdicts.duns, window_size)
            AS ways
    FROM verdicts
    CROSS JOIN (SELECT DISTINCT sorted.key AS sort_order FROM keyed) AS orders
    CROSS JOIN (SELECT unnest([1, 2, 4, 8, 16, 32, 64, 128]) AS window_size)
    LEFT JOIN placed AS asked ON asked.id = response_id AND asked.sort_order = orders.sort_order
    LEFT JOIN placed AS listed
        ON listed.duns = verdicts.duns AND listed.sort_order = orders.sort_order
    WHERE response_id IN (SELECT response_id FROM match_responses)
        AND verdicts.duns IN (SELECT duns FROM company_directory)
)
SELECT sort_order, window_size,
    count(*) FILTER (verdict) AS confirmed,
    count(*) FILTER (verdict AND reached) AS confirmed_reached,
    count(*) FILTER (NOT verdict AND reached) AS refuted_reached,
    count(*) FILTER (verdict AND reached AND ways = 1) AS by_one_order,
    confirmed_reached / nullif(confirmed, 0) AS recall
FROM (
    SELECT * FROM reach
    UNION ALL
    SELECT DISTINCT * REPLACE ('any' AS sort_order, ways > 0 AS reached) FROM reach
)
GROUP BY sort_order, window_size
