WITH monthly AS (
    SELECT customer_id, date_trunc('month', order_date)::DATE AS order_month, coalesce(sum(line_revenue), 0) AS spend
    FROM clean_orders LEFT JOIN (SELECT order_id, line_revenue FROM clean_lines) USING (order_id)
    WHERE status = 'Approved' AND order_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *
    FROM monthly
    FULL JOIN (SELECT customer_id, (order_month + INTERVAL 1 MONTH)::DATE AS order_month, spend AS earlier FROM monthly)
        USING (customer_id, order_month)
    JOIN (SELECT customer_id, min(order_month) AS first_month FROM monthly GROUP BY ALL) USING (customer_id)
)
SELECT order_month,
       coalesce(sum(spend), 0) AS revenue,
       coalesce(sum(spend) FILTER (order_month = first_month), 0) AS from_new,
       coalesce(sum(spend) FILTER (order_month > first_month AND earlier IS NULL), 0) AS from_returning,
       coalesce(sum(spend - earlier) FILTER (spend > earlier), 0) AS from_growth,
       coalesce(sum(spend - earlier) FILTER (spend < earlier), 0) AS from_decline,
       coalesce(-sum(earlier) FILTER (spend IS NULL), 0) AS from_lapsed
FROM (SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month FROM monthly)
LEFT JOIN compared USING (order_month)
GROUP BY order_month
