SELECT id, sku_code FROM skus
