-- Row count of each decision table the decision run writes.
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
, main AS (SELECT * FROM fact WHERE cat = 'housewares'), sku AS (
    SELECT product_id, seller_id, price_band, COUNT(*) AS items,
           ROUND(SUM(price), 2) AS gmv_dec,
           CAST((CAST(SUM(price) * 100 AS HUGEINT) * 2 + COUNT(price)) // NULLIF(2 * COUNT(price), 0) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS avg_price,
           ROUND(AVG(review_score), 2) AS avg_review,
           ROUND(AVG(CAST(freight_value AS DOUBLE) / NULLIF(CAST(price AS DOUBLE), 0)), 3) AS freight_ratio,
           CAST((YEAR(MAX(ts)) * 12 + MONTH(MAX(ts))) - (YEAR(MIN(ts)) * 12 + MONTH(MIN(ts))) + 1 AS INTEGER) AS months_active
    FROM main GROUP BY product_id, seller_id, price_band
), filled AS (
    SELECT *, CAST(gmv_dec AS DOUBLE) AS gmv,
           ROUND_EVEN(items / months_active, 3) AS velocity,
           COALESCE(avg_review, QUANTILE_CONT(avg_review, 0.5) OVER ()) AS review_f,
           COALESCE(freight_ratio, QUANTILE_CONT(freight_ratio, 0.5) OVER ()) AS freight_f
    FROM sku
), normed AS (
    SELECT *,
        (gmv - MIN(gmv) OVER ()) / (MAX(gmv) OVER () - MIN(gmv) OVER () + 1e-9) AS n_gmv,
        (velocity - MIN(velocity) OVER ()) / (MAX(velocity) OVER () - MIN(velocity) OVER () + 1e-9) AS n_vel,
        (review_f - MIN(review_f) OVER ()) / (MAX(review_f) OVER () - MIN(review_f) OVER () + 1e-9) AS n_rev,
        (freight_f - MIN(freight_f) OVER ()) / (MAX(freight_f) OVER () - MIN(freight_f) OVER () + 1e-9) AS n_fr
    FROM filled
), scorecard AS (
    SELECT product_id, seller_id, price_band, items, gmv, CAST(avg_price AS DOUBLE) AS avg_price, avg_review,
           freight_ratio, months_active, velocity,
           ROUND_EVEN(0.35 * n_gmv + 0.25 * n_vel + 0.25 * n_rev + 0.15 * (1 - n_fr), 4) AS score
    FROM normed
), cutoff AS (SELECT QUANTILE_CONT(score, 0.15) AS c FROM scorecard WHERE score IS NOT NULL),
delisted AS (
    SELECT s.*, CASE WHEN s.avg_review < 3.0 AND s.items >= 3 THEN 'poor_reviews' ELSE 'bottom_score' END AS reason
    FROM scorecard s, cutoff
    WHERE s.score <= cutoff.c OR (s.avg_review < 3.0 AND s.items >= 3)
), margins AS (
    SELECT CASE WHEN price_min_brl < 25 THEN 'low' WHEN price_min_brl < 50 THEN 'mid'
                WHEN price_min_brl < 100 THEN 'mid_high' ELSE 'high' END AS price_band,
           assumed_margin_rate AS m
    FROM band_margins
)
, gaps AS (
    SELECT price_band FROM (
        SELECT price_band, ROUND_EVEN(CAST((CAST(skus AS HUGEINT) * 1000000000000) // CAST(SUM(skus) OVER () AS HUGEINT) AS DECIMAL(18,0)) * CAST(0.000000000001 AS DECIMAL(13,12)), 4) AS sku_share, ROUND_EVEN(CAST((CAST(gmv * 100 AS HUGEINT) * 1000000000000) // CAST(SUM(gmv) OVER () * 100 AS HUGEINT) AS DECIMAL(18,0)) * CAST(0.000000000001 AS DECIMAL(13,12)), 4) AS gmv_share
        FROM (SELECT price_band, COUNT(DISTINCT product_id) AS skus, SUM(price) AS gmv FROM main GROUP BY price_band)
    ) WHERE (sku_share > 0 AND ROUND_EVEN(CAST((CAST(gmv_share * 10000 AS HUGEINT) * 1000000000000) // CAST(sku_share * 10000 AS HUGEINT) AS DECIMAL(18,0)) * CAST(0.000000000001 AS DECIMAL(13,12)), 2) > 1.25) OR (sku_share = 0 AND gmv_share > 0)
), sellers AS (
    SELECT DISTINCT seller_id FROM scorecard WHERE price_band IN (SELECT price_band FROM gaps) AND avg_review >= 4.5
), ev AS (
    SELECT DISTINCT price_band FROM main WHERE ts >= TIMESTAMP '2017-11-20' AND ts < TIMESTAMP '2017-11-27'
)
SELECT 'band_matrix' AS tbl, CAST(COUNT(*) AS BIGINT) AS rows FROM (SELECT DISTINCT cat, price_band FROM fact)
UNION ALL SELECT 'scorecard', COUNT(*) FROM scorecard
UNION ALL SELECT 'delist', COUNT(*) FROM delisted
UNION ALL SELECT 'onboarding', LEAST(15, COUNT(*)) FROM sellers
UNION ALL SELECT 'pricing', 9 * COUNT(*) FROM (SELECT DISTINCT price_band FROM scorecard JOIN margins USING (price_band))
UNION ALL SELECT 'promotion', COUNT(*) FROM ev JOIN margins USING (price_band)
