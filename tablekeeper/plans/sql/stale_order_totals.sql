-- Orders whose stored total is NULL or differs from the recomputed one.
WITH computed AS (
  SELECT o.order_id, o.total_amount AS stored_total,
         TRY_CAST(coalesce((SELECT sum(i.quantity * i.price) FROM (SELECT DISTINCT * FROM order_items) i
                            WHERE i.order_id = o.order_id), 0) AS DECIMAL(10,2)) AS computed_total
  FROM shop_orders o
)
SELECT order_id, stored_total, computed_total FROM computed
WHERE stored_total IS NULL OR stored_total IS DISTINCT FROM computed_total
