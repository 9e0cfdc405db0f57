SELECT source_system, field_name, count(*) AS records,
    count(*) - count(value) AS null_values,
    count(*) FILTER (NOT regexp_matches(value, '[\p{L}\p{Nd}]')) AS blank_values,
    count(DISTINCT value) AS distinct_values,
    max(length(value))::INTEGER AS max_length,
    (records - null_values - blank_values) / records AS filled_share
FROM (SELECT DISTINCT * FROM company_records)
UNPIVOT INCLUDE NULLS (
    value FOR field_name IN (name, streetaddress, city, state, postal_code, country))
GROUP BY source_system, field_name
