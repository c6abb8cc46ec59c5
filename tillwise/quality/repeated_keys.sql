SELECT table_name, key_value, count(*) AS n_rows
FROM (
    SELECT 'raw_customer' AS table_name, customer_id::VARCHAR AS key_value FROM raw_customer
    UNION ALL SELECT 'raw_product', product_id::VARCHAR FROM raw_product
    UNION ALL SELECT 'raw_orders', order_id::VARCHAR FROM raw_orders
    UNION ALL SELECT 'raw_order_items', order_id || '/' || item_no FROM raw_order_items
)
GROUP BY table_name, key_value
HAVING count(*) > 1
