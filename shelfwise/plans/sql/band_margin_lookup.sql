-- Margin rate per band code, keyed by the band of each row's lower price bound.
SELECT CASE WHEN price_min_brl < 25 THEN 'low' WHEN price_min_brl < 50 THEN 'mid'
            WHEN price_min_brl < 100 THEN 'mid_high' ELSE 'high' END AS price_band,
       price_min_brl, price_max_brl, assumed_margin_rate
FROM band_margins
