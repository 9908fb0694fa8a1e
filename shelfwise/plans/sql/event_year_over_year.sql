-- The 2017 event week against the same week of 2016 per category and band.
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
, w AS (
    SELECT *, ts >= TIMESTAMP '2017-11-20' AND ts < TIMESTAMP '2017-11-27' AS now_,
              ts >= TIMESTAMP '2016-11-21' AND ts < TIMESTAMP '2016-11-28' AS before_
    FROM fact
), g AS (
    SELECT cat, price_band,
           COUNT(*) FILTER (WHERE now_) AS items_2017, COALESCE(SUM(price) FILTER (WHERE now_), 0) AS g1,
           COUNT(*) FILTER (WHERE before_) AS items_2016, COALESCE(SUM(price) FILTER (WHERE before_), 0) AS g0
    FROM w WHERE now_ OR before_ GROUP BY cat, price_band
)
SELECT cat, price_band, items_2017, CAST(g1 AS DOUBLE) AS gmv_2017, items_2016, CAST(g0 AS DOUBLE) AS gmv_2016,
       CASE WHEN g0 = 0 THEN NULL ELSE (CAST(g1 AS DOUBLE) / CAST(g0 AS DOUBLE) - 1) * 100 END AS yoy_pct
FROM g
