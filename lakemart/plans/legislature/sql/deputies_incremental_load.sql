SELECT DISTINCT * FROM deputies WHERE id > 0
