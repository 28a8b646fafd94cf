SELECT * FROM aq
