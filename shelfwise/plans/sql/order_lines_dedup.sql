-- One row per order line; rows sharing (order_id, order_item_id) are exact copies.
SELECT DISTINCT * FROM order_lines
