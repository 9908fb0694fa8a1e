-- Count and mean of each order's review rows.
SELECT order_id, COUNT(*) AS review_rows, AVG(review_score) AS review_score FROM order_reviews GROUP BY order_id
