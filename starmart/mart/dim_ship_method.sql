SELECT ship_method_id, name AS ship_method FROM ship_method
