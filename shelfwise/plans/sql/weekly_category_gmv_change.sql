-- Weekly GMV per category with week-over-week change and trailing mean.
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
, weekly AS (
    SELECT cat, CAST(DATE_TRUNC('week', ts) AS DATE) AS week_start, SUM(price) AS g FROM fact GROUP BY cat, week_start
), span AS (SELECT cat, MIN(week_start) AS a, MAX(week_start) AS b FROM weekly GROUP BY cat),
cal AS (
    SELECT cat, CAST(UNNEST(GENERATE_SERIES(a, b, INTERVAL 7 DAY)) AS DATE) AS week_start FROM span
), filled AS (
    SELECT c.cat, c.week_start, COALESCE(w.g, 0) AS g FROM cal c LEFT JOIN weekly w USING (cat, week_start)
)
SELECT cat, week_start, CAST(g AS DOUBLE) AS gmv,
       CAST(LAG(g) OVER w AS DOUBLE) AS prev_gmv,
       CASE WHEN LAG(g) OVER w IS NULL OR LAG(g) OVER w = 0 THEN NULL
            ELSE (CAST(g AS DOUBLE) / CAST(LAG(g) OVER w AS DOUBLE) - 1) * 100 END AS wow_pct,
       AVG(CAST(g AS DOUBLE)) OVER (w ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS trailing_4w
FROM filled WINDOW w AS (PARTITION BY cat ORDER BY week_start)
