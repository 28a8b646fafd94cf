SELECT DISTINCT * FROM parties WHERE id > 0
