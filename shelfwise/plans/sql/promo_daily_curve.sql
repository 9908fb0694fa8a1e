-- Daily event-week GMV per band beside the baseline's mean daily GMV.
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
, bands AS (
    SELECT price_band, COALESCE(SUM(price) FILTER (WHERE ts >= TIMESTAMP '2017-10-23' AND ts < TIMESTAMP '2017-11-20'), 0) / 28 AS bd
    FROM fact WHERE ts >= TIMESTAMP '2017-10-23' AND ts < TIMESTAMP '2017-11-27' GROUP BY price_band
), days AS (SELECT CAST(UNNEST(GENERATE_SERIES(DATE '2017-11-20', DATE '2017-11-26', INTERVAL 1 DAY)) AS DATE) AS day),
daily AS (
    SELECT CAST(ts AS DATE) AS day, price_band, SUM(price) AS g, COUNT(*) AS n
    FROM fact WHERE ts >= TIMESTAMP '2017-11-20' AND ts < TIMESTAMP '2017-11-27' GROUP BY day, price_band
)
SELECT d.day, b.price_band, CAST(COALESCE(x.g, 0) AS DOUBLE) AS gmv, COALESCE(x.n, 0) AS items, CAST(b.bd AS DOUBLE) AS base_daily_gmv,
       CASE WHEN b.bd = 0 THEN NULL ELSE CAST(COALESCE(x.g, 0) AS DOUBLE) / CAST(b.bd AS DOUBLE) END AS index
FROM bands b CROSS JOIN days d LEFT JOIN daily x ON x.day = d.day AND x.price_band = b.price_band
