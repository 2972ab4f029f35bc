SELECT * EXCLUDE (split, country) FROM waterfalls WHERE split = 'cohort'
