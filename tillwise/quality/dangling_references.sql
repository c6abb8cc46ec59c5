SELECT relationship, missing_id, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders
FROM (
    SELECT 'order_customer' AS relationship, customer_id AS missing_id, order_id
    FROM raw_orders ANTI JOIN raw_customer USING (customer_id)
    UNION ALL
    SELECT 'item_order', order_id, order_id FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
    UNION ALL
    SELECT 'item_product', product_id, order_id FROM raw_order_items ANTI JOIN raw_product USING (product_id)
)
WHERE missing_id IS NOT NULL
GROUP BY relationship, missing_id
