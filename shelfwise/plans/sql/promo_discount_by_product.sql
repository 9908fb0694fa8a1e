-- Per-product event-week price cut against the baseline and its cost.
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
, product_prices AS (
    SELECT product_id, COUNT(*) FILTER (ts >= TIMESTAMP '2017-11-20' AND ts < TIMESTAMP '2017-11-27') AS event_units,
           AVG(price) FILTER (ts >= TIMESTAMP '2017-11-20' AND ts < TIMESTAMP '2017-11-27') AS event_price,
           AVG(price) FILTER (ts >= TIMESTAMP '2017-10-23' AND ts < TIMESTAMP '2017-11-20') AS base_price,
           COUNT(*) FILTER (ts >= TIMESTAMP '2017-10-23' AND ts < TIMESTAMP '2017-11-20') AS base_units
    FROM fact GROUP BY product_id
)
SELECT product_id, CAST(event_price AS DOUBLE) AS event_price, CAST(base_price AS DOUBLE) AS base_price, event_units,
       event_price < base_price AS cheaper,
       CAST(GREATEST(COALESCE(base_price - event_price, 0), 0) * event_units AS DOUBLE) AS discount_cost
FROM product_prices
WHERE event_units > 0 AND base_units > 0
