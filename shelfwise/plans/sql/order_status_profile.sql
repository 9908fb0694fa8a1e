-- Orders, orders with lines, lines and exact GMV per stored order status.
WITH per_order AS (
    SELECT order_id, COUNT(*) AS n, SUM(price) AS g FROM order_lines GROUP BY order_id
)
SELECT o.order_status, COUNT(*) AS orders, COUNT(p.n) AS orders_with_lines, CAST(COALESCE(SUM(p.n), 0) AS BIGINT) AS lines,
       CAST(COALESCE(SUM(p.g), 0) AS DECIMAL(22,2)) AS gmv, COALESCE(o.order_status = 'delivered', FALSE) AS delivered
FROM shop_orders o LEFT JOIN per_order p USING (order_id)
GROUP BY o.order_status
