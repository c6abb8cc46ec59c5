WITH days AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM clean_orders WHERE status = 'Approved' AND order_date IS NOT NULL)
)
SELECT customer_id, count(gap) AS n_gaps, median(gap)::DOUBLE AS median_gap, max(gap)::INT AS longest_gap,
       (SELECT max(order_date) FROM days) - max(order_date) > max(gap) AS overdue
FROM days
GROUP BY customer_id
HAVING n_gaps > 0
