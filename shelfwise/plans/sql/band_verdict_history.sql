-- Band verdicts per calendar quarter of the policy categories.
WITH review_means AS (
    SELECT order_id, AVG(review_score) AS review_score FROM order_reviews GROUP BY order_id
), scoped AS (
    SELECT product_category_name, product_category_name_english AS cat
    FROM category_names
    WHERE product_category_name IS NOT NULL AND product_category_name_english IS NOT NULL AND product_category_name_english IN ('housewares', 'bed_bath_table', 'furniture_decor')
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
, metrics AS (
    SELECT cat, CAST(DATE_TRUNC('quarter', ts) AS DATE) AS quarter, price_band, COUNT(DISTINCT product_id) AS skus,
           ROUND(SUM(price), 2) AS gmv
    FROM fact GROUP BY cat, quarter, price_band
), shares AS (
    SELECT *, ROUND_EVEN(CAST((CAST(skus AS HUGEINT) * 1000000000000) // CAST(SUM(skus) OVER (PARTITION BY cat, quarter) AS HUGEINT) AS DECIMAL(18,0)) * CAST(0.000000000001 AS DECIMAL(13,12)), 4) AS sku_share,
           ROUND_EVEN(CAST((CAST(gmv * 100 AS HUGEINT) * 1000000000000) // CAST(SUM(gmv) OVER (PARTITION BY cat, quarter) * 100 AS HUGEINT) AS DECIMAL(18,0)) * CAST(0.000000000001 AS DECIMAL(13,12)), 4) AS gmv_share
    FROM metrics
), ratios AS (
    SELECT *, CASE WHEN sku_share = 0 THEN NULL ELSE ROUND_EVEN(CAST((CAST(gmv_share * 10000 AS HUGEINT) * 1000000000000) // CAST(sku_share * 10000 AS HUGEINT) AS DECIMAL(18,0)) * CAST(0.000000000001 AS DECIMAL(13,12)), 2) END AS gap_ratio FROM shares
)
SELECT cat, quarter, price_band, skus, CAST(gmv AS DOUBLE) AS gmv, CAST(sku_share AS DOUBLE) AS sku_share,
       CAST(gmv_share AS DOUBLE) AS gmv_share, CAST(gap_ratio AS DOUBLE) AS gap_ratio,
       CASE WHEN gap_ratio > 1.25 THEN 'undersupplied' WHEN sku_share = 0 AND gmv_share > 0 THEN 'undersupplied'
            WHEN gap_ratio < 0.8 THEN 'oversupplied' ELSE 'balanced' END AS band_verdict
FROM ratios
