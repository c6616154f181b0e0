SELECT * FROM case_natural_keys
