WITH marked AS (
    SELECT *, coalesce(recorded_at > lag(recorded_at) OVER in_time + INTERVAL 30 MINUTES, true) AS opens
    FROM (SELECT DISTINCT * FROM raw_orders WHERE customer_id IS NOT NULL)
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY recorded_at, order_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY customer_id ORDER BY recorded_at, order_id) AS session_no FROM marked
)
SELECT customer_id, min(recorded_at) AT TIME ZONE 'UTC' AS session_start,
       max(recorded_at) AT TIME ZONE 'UTC' AS session_end, count(*) AS n_orders, count(*) FILTER (is_online) AS n_online
FROM numbered
GROUP BY customer_id, session_no
