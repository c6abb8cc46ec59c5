WITH approved AS (
    SELECT * FROM clean_orders WHERE status = 'Approved' AND order_date IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM approved
)
SELECT day AS order_date, count(*) FILTER (o.order_date = day) AS n_orders,
       count(*) FILTER (o.order_date = day AND is_online) AS n_online,
       count(*) FILTER (o.order_date > day - 7) AS orders_7d, count(DISTINCT customer_id) AS customers_28d
FROM calendar LEFT JOIN approved o ON o.order_date BETWEEN day - 27 AND day
GROUP BY day
