-- One 'create' entry per distinct order, numbered in order_id order, dated 2026-06-30 12:00.
SELECT CAST(row_number() OVER (ORDER BY order_id) AS BIGINT) AS log_id, order_id, customer_id,
       'create' AS action, TIMESTAMP '2026-06-30 12:00:00' AS log_date
FROM (SELECT order_id, any_value(customer_id) AS customer_id FROM shop_orders GROUP BY order_id)
