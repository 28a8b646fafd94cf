SELECT * EXCLUDE (mudou) FROM deputy_periods
