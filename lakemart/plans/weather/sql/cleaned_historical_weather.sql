SELECT * FROM chw
