-- Within-product price elasticity per band of the main category from product-week data.
WITH review_means AS (
    SELECT order_id, AVG(review_score) AS review_score FROM order_reviews GROUP BY order_id
), scoped AS (
    SELECT product_category_name, product_category_name_english AS cat
    FROM category_names
    WHERE product_category_name IS NOT NULL AND product_category_name_english IS NOT NULL AND product_category_name_english = 'housewares'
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
, weekly AS (
    SELECT product_id, DATE_TRUNC('week', ts) AS week, COUNT(*) AS units, SUM(price) / COUNT(price) AS p
    FROM fact WHERE price IS NOT NULL AND price > 0 GROUP BY product_id, week
), obs AS (
    SELECT *, CASE WHEN p < 25 THEN 'low' WHEN p < 50 THEN 'mid' WHEN p < 100 THEN 'mid_high' ELSE 'high' END AS price_band,
           LN(CAST(p AS DOUBLE)) AS x, LN(CAST(units AS DOUBLE)) AS y
    FROM weekly
), kept AS (
    SELECT *, x - AVG(x) OVER w AS xd, y - AVG(y) OVER w AS yd, COUNT(DISTINCT p) OVER w AS nd
    FROM obs WINDOW w AS (PARTITION BY price_band, product_id)
)
SELECT price_band, CASE WHEN SUM(xd * xd) > 1e-12 THEN SUM(xd * yd) / SUM(xd * xd) END AS elasticity,
       COUNT(*) AS n_obs, COUNT(DISTINCT product_id) AS n_products
FROM kept WHERE nd >= 2 GROUP BY price_band
