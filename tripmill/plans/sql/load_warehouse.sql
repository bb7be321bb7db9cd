SELECT * FROM loaded_warehouse
