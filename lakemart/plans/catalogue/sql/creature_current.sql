SELECT * FROM creature_current
