SELECT order_date, count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers
FROM clean_orders
WHERE status = 'Approved' AND is_online
GROUP BY order_date
