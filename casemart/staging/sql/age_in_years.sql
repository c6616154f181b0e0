SELECT * FROM case_ages
