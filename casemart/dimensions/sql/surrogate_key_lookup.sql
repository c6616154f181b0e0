SELECT * EXCLUDE (warehouse) FROM case_keys WHERE warehouse = 'unchanged'
