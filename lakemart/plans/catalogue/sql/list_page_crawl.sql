SELECT endpoint, id, name FROM items
