-- Per order, the sum of quantity x price over its distinct items; 0.00 without items.
SELECT o.order_id,
       TRY_CAST(coalesce((SELECT sum(i.quantity * i.price) FROM (SELECT DISTINCT * FROM order_items) i
                          WHERE i.order_id = o.order_id), 0) AS DECIMAL(10,2)) AS order_total
FROM (SELECT DISTINCT order_id FROM shop_orders) o
