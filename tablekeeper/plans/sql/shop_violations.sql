-- Declared keys, required values, references, unique email and lengths of the shop tables.
SELECT 'shop_customers' AS table_name, customer_id AS row_key, 'not_null:full_name' AS rule FROM shop_customers WHERE full_name IS NULL
UNION SELECT 'shop_customers', customer_id, 'not_null:email' FROM shop_customers WHERE email IS NULL
UNION SELECT 'shop_customers', customer_id, 'key' FROM shop_customers GROUP BY customer_id HAVING COUNT(*) > 1
UNION SELECT 'shop_customers', c.customer_id, 'unique:email' FROM shop_customers c
  WHERE c.email IS NOT NULL AND EXISTS (SELECT 1 FROM shop_customers o WHERE o.email = c.email AND o.customer_id < c.customer_id)
UNION SELECT 'shop_customers', customer_id, 'length:full_name' FROM shop_customers WHERE length(rtrim(full_name, ' ')) > 100
UNION SELECT 'shop_customers', customer_id, 'length:email' FROM shop_customers WHERE length(rtrim(email, ' ')) > 100
UNION SELECT 'shop_products', product_id, 'not_null:product_name' FROM shop_products WHERE product_name IS NULL
UNION SELECT 'shop_products', product_id, 'not_null:price' FROM shop_products WHERE price IS NULL
UNION SELECT 'shop_products', product_id, 'not_null:stock_quantity' FROM shop_products WHERE stock_quantity IS NULL
UNION SELECT 'shop_products', product_id, 'key' FROM shop_products GROUP BY product_id HAVING COUNT(*) > 1
UNION SELECT 'shop_products', product_id, 'length:product_name' FROM shop_products WHERE length(rtrim(product_name, ' ')) > 100
UNION SELECT 'shop_orders', order_id, 'key' FROM shop_orders GROUP BY order_id HAVING COUNT(*) > 1
UNION SELECT 'shop_orders', o.order_id, 'reference:customer_id' FROM shop_orders o
  WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION SELECT 'order_items', order_item_id, 'not_null:quantity' FROM order_items WHERE quantity IS NULL
UNION SELECT 'order_items', order_item_id, 'not_null:price' FROM order_items WHERE price IS NULL
UNION SELECT 'order_items', order_item_id, 'key' FROM order_items GROUP BY order_item_id HAVING COUNT(*) > 1
UNION SELECT 'order_items', i.order_item_id, 'reference:order_id' FROM order_items i
  WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION SELECT 'order_items', i.order_item_id, 'reference:product_id' FROM order_items i
  WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id)
