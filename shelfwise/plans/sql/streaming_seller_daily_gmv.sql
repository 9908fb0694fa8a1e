-- Daily delivered items and GMV per seller.
SELECT l.seller_id, CAST(o.order_purchase_timestamp AS DATE) AS day, COUNT(*) AS items,
       CAST(COALESCE(SUM(l.price), 0) AS DECIMAL(22,2)) AS gmv
FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id AND o.order_status = 'delivered'
GROUP BY l.seller_id, day
