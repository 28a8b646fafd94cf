SELECT * FROM hw
