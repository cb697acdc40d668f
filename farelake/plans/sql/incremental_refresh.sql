SELECT * FROM {warehouse_refresh}
