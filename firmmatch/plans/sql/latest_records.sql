-- Each account's last record, with its number of records.
SELECT *, count(*) OVER (PARTITION BY source_id) AS records
FROM (SELECT DISTINCT * FROM company_records WHERE source_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY submitted_at DESC, record_id DESC) = 1
