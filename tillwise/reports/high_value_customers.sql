SELECT customer_id, industry, count(DISTINCT order_id) AS n_orders, sum(line_revenue)::DECIMAL(38, 2) AS revenue
FROM clean_lines
WHERE status = 'Approved' AND industry IN ('IT', 'Health')
GROUP BY customer_id, industry
HAVING n_orders >= 8 AND revenue > 50000
