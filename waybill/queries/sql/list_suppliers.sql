SELECT id, name FROM suppliers
