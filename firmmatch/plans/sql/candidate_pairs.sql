-- uses: pairs
SELECT id AS record_id, duns, by_name, by_postcode, by_city_name
FROM pairs
WHERE side = 'record' AND listing = 'entry'
