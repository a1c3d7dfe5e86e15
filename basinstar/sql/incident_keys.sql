SELECT DISTINCT uwi, production_month, product_type FROM cost_incidents WHERE product_type IS NOT NULL
