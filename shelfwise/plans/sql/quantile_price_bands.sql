-- Quartile price bands per category.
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
, priced AS (SELECT * FROM fact WHERE price IS NOT NULL),
edges AS (
    SELECT cat, QUANTILE_CONT(CAST(price AS DOUBLE), 0.25) AS q1, QUANTILE_CONT(CAST(price AS DOUBLE), 0.5) AS q2,
           QUANTILE_CONT(CAST(price AS DOUBLE), 0.75) AS q3 FROM priced GROUP BY cat
), banded AS (
    SELECT p.*, e.q1, e.q2, e.q3,
           CASE WHEN price < q1 THEN 1 WHEN price < q2 THEN 2 WHEN price < q3 THEN 3 ELSE 4 END AS band
    FROM priced p JOIN edges e USING (cat)
)
SELECT cat, CAST(band AS INTEGER) AS band,
       ANY_VALUE(CASE band WHEN 2 THEN q1 WHEN 3 THEN q2 WHEN 4 THEN q3 END) AS lower_edge,
       ANY_VALUE(CASE band WHEN 1 THEN q1 WHEN 2 THEN q2 WHEN 3 THEN q3 END) AS upper_edge,
       COUNT(*) AS items, COUNT(DISTINCT product_id) AS skus, CAST(SUM(price) AS DECIMAL(22,2)) AS gmv
FROM banded GROUP BY cat, band
