SELECT * FROM case_regions
