-- Event week against the four-week baseline per seller of the main category.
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
, w AS (
    SELECT *, ts >= TIMESTAMP '2017-11-20' AND ts < TIMESTAMP '2017-11-27' AS ev,
              ts >= TIMESTAMP '2017-10-23' AND ts < TIMESTAMP '2017-11-20' AS bl
    FROM fact
), g AS (
    SELECT seller_id, COALESCE(SUM(price) FILTER (WHERE ev), 0) AS e, COUNT(*) FILTER (WHERE ev) AS event_items,
           COALESCE(SUM(price) FILTER (WHERE bl), 0) / 4.0 AS wk
    FROM w WHERE ev OR bl GROUP BY seller_id
)
SELECT seller_id, CAST(e AS DOUBLE) AS event_gmv, event_items, CAST(wk AS DOUBLE) AS gmv_wk,
       CAST(e - wk AS DOUBLE) AS incr_gmv,
       CASE WHEN wk = 0 THEN NULL ELSE (CAST(e AS DOUBLE) / CAST(wk AS DOUBLE) - 1) * 100 END AS lift_pct
FROM g
