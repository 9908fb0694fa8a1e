-- One row per order line once every copy has arrived.
SELECT DISTINCT * FROM order_lines
