-- Pairs of products that at least two orders hold together, with the orders of each.
WITH held AS (
  SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), orders_of AS (
  SELECT product_id, count(*) AS n FROM held GROUP BY product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN orders_of x ON x.product_id = a.product_id JOIN orders_of y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id HAVING count(*) >= 2
