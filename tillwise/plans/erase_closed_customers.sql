WITH closed AS (
    SELECT customer_id FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1 AND op = 'delete'
)
SELECT customer_id, customer_id IN (SELECT customer_id FROM raw_customer) AS was_stored,
       count(DISTINCT order_id) AS n_orders, count(item_no) AS n_items
FROM closed
LEFT JOIN (SELECT DISTINCT order_id, customer_id FROM raw_orders) USING (customer_id)
LEFT JOIN (SELECT DISTINCT order_id, item_no FROM raw_order_items) USING (order_id)
GROUP BY customer_id
