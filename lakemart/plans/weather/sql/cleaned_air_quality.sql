SELECT * FROM caq
