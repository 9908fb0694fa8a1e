-- The fifteen sellers with the most GMV across the catalogue.
WITH review_means AS (
    SELECT order_id, AVG(review_score) AS review_score FROM order_reviews GROUP BY order_id
), scoped AS (
    SELECT product_category_name, product_category_name_english AS cat
    FROM category_names
    WHERE product_category_name IS NOT NULL AND product_category_name_english IS NOT NULL 
), fact AS (
    SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.price, l.freight_value,
           o.order_purchase_timestamp AS ts, c.cat, CAST(r.review_score AS DOUBLE) AS review_score,
           CASE WHEN l.price < 25 THEN 'low' WHEN l.price < 50 THEN 'mid'
                WHEN l.price < 100 THEN 'mid_high' ELSE 'high' END AS price_band
    FROM order_lines l
    JOIN shop_orders o ON o.order_id = l.order_id AND o.order_status = 'delivered'
    JOIN products p ON p.product_id = l.product_id
    JOIN scoped c ON c.product_category_name = p.product_category_name
    LEFT JOIN review_means r ON r.order_id = l.order_id
)
SELECT seller_id, CAST(SUM(price) AS DOUBLE) AS gmv_estimate FROM fact GROUP BY seller_id
ORDER BY SUM(price) DESC NULLS LAST, seller_id LIMIT 15
