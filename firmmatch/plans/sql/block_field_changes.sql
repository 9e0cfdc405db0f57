WITH followed(block_id, field_name) AS (
    VALUES ('companyinfo_L2_v1', 'employees'), ('financials_L1_v1', 'revenueUsd'),
        ('financials_L1_v1', 'riskClass'), ('hierarchy_L1_v1', 'parentDuns')
), versions AS (
    SELECT DISTINCT *, try_cast(payload AS JSON) ->> field_name AS new_value
    FROM data_blocks JOIN followed USING (block_id)
    WHERE json_type(try_cast(payload AS JSON)) = 'OBJECT'
)
SELECT fetch_id, field_name, duns, fetched_at, lag(new_value) OVER history AS old_value, new_value
FROM versions
WINDOW history AS (PARTITION BY duns, field_name ORDER BY fetched_at, fetch_id)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
