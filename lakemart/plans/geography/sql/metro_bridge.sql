SELECT * FROM metro_bridge
