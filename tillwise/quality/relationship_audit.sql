WITH links AS (
    SELECT 'order_customer' AS relationship, customer_id AS id,
           (SELECT count(*) FROM raw_customer p WHERE p.customer_id = c.customer_id) AS n_parents
    FROM raw_orders c
    UNION ALL
    SELECT 'item_order', order_id, (SELECT count(*) FROM raw_orders p WHERE p.order_id = c.order_id)
    FROM raw_order_items c
    UNION ALL
    SELECT 'item_product', product_id, (SELECT count(*) FROM raw_product p WHERE p.product_id = c.product_id)
    FROM raw_order_items c
)
SELECT relationship, count(n_parents) FILTER (id IS NULL) AS n_null_key,
       count(id) FILTER (n_parents = 0) AS n_no_parent, count(id) FILTER (n_parents = 1) AS n_one_parent,
       count(id) FILTER (n_parents > 1) AS n_many_parents
FROM (VALUES ('order_customer'), ('item_order'), ('item_product')) AS audited(relationship)
LEFT JOIN links USING (relationship)
GROUP BY relationship
