SELECT *, n_dangling = 0 AS passed
FROM (
    SELECT 'raw' AS layer, 'order_customer' AS relationship, count(*) AS n_rows,
           count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM raw_customer)) AS n_dangling
    FROM raw_orders
    UNION ALL
    SELECT 'raw', 'item_order', count(*), count(order_id) FILTER (order_id NOT IN (SELECT order_id FROM raw_orders))
    FROM raw_order_items
    UNION ALL
    SELECT 'raw', 'item_product', count(*),
           count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM raw_product))
    FROM raw_order_items
    UNION ALL
    SELECT 'clean', 'order_customer', count(*),
           count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM clean_customer))
    FROM clean_orders
    UNION ALL
    SELECT 'clean', 'item_order', count(*), count(order_id) FILTER (order_id NOT IN (SELECT order_id FROM clean_orders))
    FROM clean_items
    UNION ALL
    SELECT 'clean', 'item_product', count(*),
           count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM clean_products))
    FROM clean_items
)
