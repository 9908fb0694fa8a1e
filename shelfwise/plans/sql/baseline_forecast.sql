-- Trend forecast of each main-category band's event-week GMV from the eight weeks before it.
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
, hist AS (
    SELECT price_band, CAST(DATE_DIFF('day', TIMESTAMP '2017-09-25', ts) // 7 AS INTEGER) AS i, CAST(SUM(price) AS DOUBLE) AS g
    FROM fact WHERE ts >= TIMESTAMP '2017-09-25' AND ts < TIMESTAMP '2017-11-20' GROUP BY price_band, i
), ev AS (
    SELECT price_band, CAST(SUM(price) AS DOUBLE) AS actual_event_gmv
    FROM fact WHERE ts >= TIMESTAMP '2017-11-20' AND ts < TIMESTAMP '2017-11-27' GROUP BY price_band
), bands AS (SELECT price_band FROM hist UNION SELECT price_band FROM ev),
filled AS (
    SELECT b.price_band, w.i, COALESCE(h.g, 0.0) AS g
    FROM bands b CROSS JOIN RANGE(0, 8) w(i) LEFT JOIN hist h ON h.price_band = b.price_band AND h.i = w.i
), fit AS (
    SELECT price_band, AVG(g) AS baseline_mean_wk, REGR_SLOPE(g, i) AS slope, REGR_INTERCEPT(g, i) AS intercept FROM filled GROUP BY price_band
)
SELECT f.price_band, 8 AS weeks_used, f.baseline_mean_wk, f.slope AS trend_per_week,
       GREATEST(0.0, f.intercept + f.slope * 8) AS trend_forecast, e.actual_event_gmv,
       CASE WHEN GREATEST(0.0, f.intercept + f.slope * 8) > 0
            THEN (COALESCE(e.actual_event_gmv, 0) / GREATEST(0.0, f.intercept + f.slope * 8) - 1) * 100 END AS lift_vs_forecast_pct
FROM fit f LEFT JOIN ev e USING (price_band)
