-- GP change of a +5% move at elasticity -1.2 after delisting, split into effects per band.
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
, sku AS (
    SELECT product_id, seller_id, price_band, COUNT(*) AS items,
           ROUND(SUM(price), 2) AS gmv_dec,
           CAST((CAST(SUM(price) * 100 AS HUGEINT) * 2 + COUNT(price)) // NULLIF(2 * COUNT(price), 0) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS avg_price,
           ROUND(AVG(review_score), 2) AS avg_review,
           ROUND(AVG(CAST(freight_value AS DOUBLE) / NULLIF(CAST(price AS DOUBLE), 0)), 3) AS freight_ratio,
           CAST((YEAR(MAX(ts)) * 12 + MONTH(MAX(ts))) - (YEAR(MIN(ts)) * 12 + MONTH(MIN(ts))) + 1 AS INTEGER) AS months_active
    FROM fact GROUP BY product_id, seller_id, price_band
), filled AS (
    SELECT *, CAST(gmv_dec AS DOUBLE) AS gmv,
           ROUND_EVEN(items / months_active, 3) AS velocity,
           COALESCE(avg_review, (SELECT QUANTILE_CONT(avg_review, 0.5) FROM sku)) AS review_f,
           COALESCE(freight_ratio, (SELECT QUANTILE_CONT(freight_ratio, 0.5) FROM sku)) AS freight_f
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
)
, cutoff AS (SELECT QUANTILE_CONT(score, 0.15) AS c FROM scorecard WHERE score IS NOT NULL),
delisted AS (
    SELECT s.*, CASE WHEN s.avg_review < 3.0 AND s.items >= 3 THEN 'poor_reviews' ELSE 'bottom_score' END AS reason
    FROM scorecard s, cutoff
    WHERE s.score <= cutoff.c OR (s.avg_review < 3.0 AND s.items >= 3)
)
, margins AS (
    SELECT CASE WHEN price_min_brl < 25 THEN 'low' WHEN price_min_brl < 50 THEN 'mid'
                WHEN price_min_brl < 100 THEN 'mid_high' ELSE 'high' END AS price_band,
           assumed_margin_rate AS m
    FROM band_margins
), flagged AS (
    SELECT s.price_band, s.gmv, d.product_id IS NOT NULL AS gone, m.m
    FROM scorecard s
    LEFT JOIN (SELECT DISTINCT product_id, seller_id, price_band FROM delisted) d USING (product_id, seller_id, price_band)
    JOIN margins m USING (price_band)
    WHERE s.gmv IS NOT NULL
), per AS (
    SELECT price_band, SUM(gmv) AS g, SUM(CASE WHEN gone THEN 0.0 ELSE gmv END) AS g_r, ANY_VALUE(m) AS m
    FROM flagged GROUP BY price_band
), step AS (
    SELECT price_band, g, m, g * m AS base_gp, -(g - g_r) * m AS delisting_effect, g_r * 0.05 AS price_effect,
           g_r * (m + 0.05) * ((1 + (-1.2) * 0.05) - 1) AS response, g_r * (1 + 0.05) * (1 + (-1.2) * 0.05) AS new_gmv
    FROM per
), tot AS (SELECT SUM(g) AS tg, SUM(new_gmv) AS tn, SUM(base_gp) / SUM(g) AS m0 FROM step)
SELECT price_band, base_gp, delisting_effect, price_effect,
       response - (new_gmv / tn - g / tg) * tn * (m - m0) AS volume_effect,
       (new_gmv / tn - g / tg) * tn * (m - m0) AS mix_effect,
       base_gp + delisting_effect + price_effect + response AS new_gp
FROM step, tot
