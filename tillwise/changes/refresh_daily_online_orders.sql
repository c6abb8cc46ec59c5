WITH latest AS (
    SELECT * FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
), snapshots AS (
    SELECT false AS is_after, order_id, customer_id, order_date, status, is_online FROM raw_orders
    UNION
    SELECT true, order_id, customer_id, order_date, status, is_online FROM raw_orders ANTI JOIN latest USING (order_id)
    UNION
    SELECT true, order_id, customer_id, order_date, status, is_online FROM latest WHERE op <> 'delete'
)
SELECT order_date, count(*) FILTER (NOT is_after) AS n_orders_before, count(*) FILTER (is_after) AS n_orders,
       count(DISTINCT customer_id) FILTER (is_after) AS n_customers
FROM snapshots SEMI JOIN raw_customer USING (customer_id)
WHERE status = 'Approved' AND is_online AND order_date IS NOT NULL
GROUP BY order_date
