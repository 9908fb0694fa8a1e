-- Accepted and rejected rows per raw table.
SELECT 'order_lines' AS tbl,
       COUNT(*) FILTER (WHERE NOT rej) AS accepted, COUNT(*) FILTER (WHERE rej) AS rejected
FROM (SELECT COALESCE(order_id IS NULL OR order_item_id IS NULL OR product_id IS NULL OR seller_id IS NULL
               OR order_item_id < 1 OR price < 0 OR freight_value < 0, FALSE) AS rej FROM order_lines)
UNION ALL
SELECT 'shop_orders', COUNT(*) FILTER (WHERE NOT rej), COUNT(*) FILTER (WHERE rej)
FROM (SELECT (order_id IS NULL OR order_status IS NULL OR order_purchase_timestamp IS NULL) AS rej FROM shop_orders)
UNION ALL
SELECT 'products', COUNT(*) FILTER (WHERE NOT rej), COUNT(*) FILTER (WHERE rej)
FROM (SELECT (product_id IS NULL OR product_category_name IS NULL) AS rej FROM products)
UNION ALL
SELECT 'category_names', COUNT(*) FILTER (WHERE NOT rej), COUNT(*) FILTER (WHERE rej)
FROM (SELECT (product_category_name IS NULL OR product_category_name_english IS NULL) AS rej FROM category_names)
UNION ALL
SELECT 'order_reviews', COUNT(*) FILTER (WHERE NOT rej), COUNT(*) FILTER (WHERE rej)
FROM (SELECT COALESCE(review_id IS NULL OR order_id IS NULL OR review_score IS NULL
               OR review_score < 1 OR review_score > 5, FALSE) AS rej FROM order_reviews)
