WITH order_values AS (
    SELECT order_id, sum(line_revenue) AS order_value FROM clean_lines GROUP BY order_id
), buyers AS (
    SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days, count(*) AS n_orders,
           coalesce(sum(order_value), 0)::DECIMAL(38, 2) AS revenue
    FROM clean_orders LEFT JOIN order_values USING (order_id)
    WHERE status = 'Approved' AND order_date IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY n_orders) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
