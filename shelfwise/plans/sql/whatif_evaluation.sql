-- Valid what-if scenarios evaluated against the main category's band baseline.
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
), sku AS (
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
), margins AS (
    SELECT CASE WHEN price_min_brl < 25 THEN 'low' WHEN price_min_brl < 50 THEN 'mid'
                WHEN price_min_brl < 100 THEN 'mid_high' ELSE 'high' END AS price_band,
           assumed_margin_rate AS m
    FROM band_margins
), baseline AS (
    SELECT s.price_band, CAST(SUM(CAST(s.gmv AS DECIMAL(22,2))) AS DOUBLE) AS g, ANY_VALUE(m.m) AS m
    FROM scorecard s JOIN margins m USING (price_band) GROUP BY s.price_band
), resolved AS (
    SELECT s.scenario_id, s.price_band, b.g IS NOT NULL AS known,
           COALESCE(s.base_gmv, b.g) AS bb, COALESCE(s.margin, b.m) AS mm, s.price_move AS p, s.elasticity AS e,
           s.delist_share AS ds, s.affected_share AS a, s.traffic_lift AS t, s.discount AS d
    FROM price_scenarios s LEFT JOIN baseline b ON b.price_band = s.price_band
), checked AS (
    SELECT *, CASE
        WHEN price_band IS NULL OR NOT known THEN 'unknown_band'
        WHEN bb IS NULL OR mm IS NULL OR p IS NULL OR e IS NULL OR ds IS NULL OR a IS NULL OR t IS NULL OR d IS NULL
             OR NOT (isfinite(bb) AND isfinite(mm) AND isfinite(p) AND isfinite(e) AND isfinite(ds) AND isfinite(a) AND isfinite(t) AND isfinite(d)) THEN 'not_finite'
        WHEN bb <= 0 THEN 'base'
        WHEN mm <= 0 OR mm >= 0.9 THEN 'margin'
        WHEN a < 0 OR a > 1 THEN 'affected_share'
        WHEN ds < 0 OR ds > 0.5 THEN 'delist_share'
        WHEN d < 0 OR d > 0.5 THEN 'discount'
        END AS reason
    FROM resolved
)
, ev AS (
    SELECT *, GREATEST(0.0, 1 + e * p) AS v FROM checked WHERE reason IS NULL
), res AS (
    SELECT scenario_id, price_band, v AS volume_factor, bb * mm AS base_gp, bb * (1 + p) * v AS scenario_gmv,
           bb * v * ((1 + p) - (1 - mm)) AS scenario_gp,
           bb * v * (1 - a) * (1 + t) * (1 + p) * (1 - d) AS promo_gmv,
           bb * v * (1 - a) * (1 + t) * ((1 + p) * (1 - d) - (1 - mm)) AS promo_gp,
           ROUND((bb * v * ((1 + p) - (1 - mm)) / (bb * mm) - 1) * 100, 9) AS gp_delta_pct,
           p, t, CASE WHEN a = 0 THEN 0.0 ELSE ds / a END AS eff
    FROM ev
)
SELECT scenario_id, price_band, volume_factor, base_gp, scenario_gmv, scenario_gp, promo_gmv, promo_gp, gp_delta_pct,
       CASE WHEN price_band = 'high' AND p > 0 AND gp_delta_pct > 0 THEN 'raise_gradually'
            WHEN price_band = 'low' AND p > 0 THEN 'hold_price'
            WHEN gp_delta_pct < 0 OR promo_gp < 0 THEN 'margin_erosion'
            WHEN t > 0 THEN 'favor_traffic'
            WHEN eff >= 1.4 THEN 'delist_skus' ELSE 'pilot_first' END AS decision,
       CASE WHEN price_band = 'high' AND p > 0 AND gp_delta_pct > 0 THEN FALSE
            WHEN price_band = 'low' AND p > 0 THEN TRUE
            WHEN gp_delta_pct < 0 OR promo_gp < 0 THEN TRUE
            WHEN t > 0 THEN FALSE
            WHEN eff >= 1.4 THEN FALSE ELSE TRUE END AS caution
FROM res
