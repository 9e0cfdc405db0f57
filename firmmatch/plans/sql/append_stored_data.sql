-- uses: append_data
SELECT * FROM append_data
