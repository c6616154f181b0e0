SELECT * FROM case_date_keys
