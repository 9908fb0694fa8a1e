-- Key and reference faults of the raw marketplace tables.
SELECT DISTINCT * FROM (
    SELECT 'duplicate_line' AS check_name, 'order_lines' AS tbl, order_id || '#' || CAST(order_item_id AS VARCHAR) AS key,
           CAST(COUNT(*) AS VARCHAR) AS detail
    FROM order_lines GROUP BY order_id, order_item_id HAVING COUNT(*) > 1
    UNION ALL
    SELECT 'orphan_line', 'order_lines', order_id || '#' || CAST(order_item_id AS VARCHAR), NULL
    FROM order_lines l WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
    UNION ALL
    SELECT DISTINCT 'missing_product', 'order_lines', product_id, NULL
    FROM order_lines l WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id)
    UNION ALL
    SELECT 'orphan_review', 'order_reviews', review_id, order_id
    FROM order_reviews r WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = r.order_id)
    UNION ALL
    SELECT 'shared_review_id', 'order_reviews', review_id, CAST(COUNT(DISTINCT order_id) AS VARCHAR)
    FROM order_reviews GROUP BY review_id HAVING COUNT(DISTINCT order_id) > 1
    UNION ALL
    SELECT 'untranslated_category', 'products', product_category_name, CAST(COUNT(*) AS VARCHAR)
    FROM products p WHERE product_category_name IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM category_names c WHERE c.product_category_name = p.product_category_name)
    GROUP BY product_category_name
    UNION ALL
    SELECT 'null_category', 'products', NULL, CAST(COUNT(*) AS VARCHAR)
    FROM products WHERE product_category_name IS NULL HAVING COUNT(*) > 0
)
