SELECT DISTINCT order_id, customer_id, order_date, status,
       CASE WHEN customer_id IS NULL THEN 'null_customer'
            WHEN customer_id IN (SELECT customer_id FROM raw_customer) THEN 'accepted'
            ELSE 'unknown_customer' END AS verdict
FROM raw_orders
