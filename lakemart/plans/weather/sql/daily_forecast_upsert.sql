SELECT * FROM df
