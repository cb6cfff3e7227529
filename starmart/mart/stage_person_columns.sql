SELECT * EXCLUDE (demographics, modified_date) FROM person
