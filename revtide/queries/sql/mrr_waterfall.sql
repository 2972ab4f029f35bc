SELECT * EXCLUDE (split, country, cohort_month) FROM waterfalls WHERE split IS NULL
