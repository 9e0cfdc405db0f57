-- uses: answers
SELECT name, streetaddress, city, state, postal_code, country FROM company_records
EXCEPT
SELECT name, streetaddress, city, state, postal_code, country FROM answers WHERE outcome != 'failed'
