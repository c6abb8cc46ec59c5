WITH latest AS (
    SELECT * FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT order_id, customer_id, order_date, status, is_online, update_id FROM latest WHERE op <> 'delete'
UNION
SELECT order_id, customer_id, order_date, status, is_online, NULL FROM raw_orders ANTI JOIN latest USING (order_id)
