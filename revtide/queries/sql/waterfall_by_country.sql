SELECT * EXCLUDE (split, cohort_month) FROM waterfalls WHERE split = 'country'
