SELECT * FROM case_measures
