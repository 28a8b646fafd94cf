SELECT id AS id_location_area, replace(name, '-', '_') AS nome_location_area FROM items WHERE endpoint = 'location-area'
