SELECT source_id, name, streetaddress, city, state, postal_code, country FROM company_records
