WITH active AS (
    SELECT customer_id, month, min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM (
        SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month
        FROM clean_orders
        WHERE status = 'Approved' AND order_date IS NOT NULL
    )
), grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(month) FROM active))))::INT
               AS months_since
    FROM active
    GROUP BY cohort_month
)
SELECT g.cohort_month, months_since, cohort_size, count(customer_id) AS n_active, n_active / cohort_size AS retention
FROM grid g
LEFT JOIN active a ON a.cohort_month = g.cohort_month AND date_diff('month', a.cohort_month, a.month) = months_since
GROUP BY g.cohort_month, months_since, cohort_size
