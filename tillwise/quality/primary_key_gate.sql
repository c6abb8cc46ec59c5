WITH keys AS (
    SELECT layer, table_name, id IS NULL OR item_no IS NULL AS incomplete, count(*) AS n
    FROM (
        SELECT 'raw' AS layer, 'customer' AS table_name, customer_id AS id, 0 AS item_no FROM raw_customer
        UNION ALL SELECT 'raw', 'products', product_id, 0 FROM raw_product
        UNION ALL SELECT 'raw', 'orders', order_id, 0 FROM raw_orders
        UNION ALL SELECT 'raw', 'order_items', order_id, item_no FROM raw_order_items
        UNION ALL SELECT 'clean', 'customer', customer_id, 0 FROM clean_customer
        UNION ALL SELECT 'clean', 'products', product_id, 0 FROM clean_products
        UNION ALL SELECT 'clean', 'orders', order_id, 0 FROM clean_orders
        UNION ALL SELECT 'clean', 'order_items', order_id, item_no FROM clean_items
    )
    GROUP BY layer, table_name, id, item_no
), gated AS (
    SELECT layer, unnest(['customer', 'products', 'orders', 'order_items']) AS table_name
    FROM (VALUES ('raw'), ('clean')) AS layers(layer)
)
SELECT layer, table_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (incomplete), 0)::BIGINT AS n_null_keys,
       count(*) FILTER (NOT incomplete AND n > 1) AS n_repeated_keys,
       n_null_keys = 0 AND n_repeated_keys = 0 AS passed
FROM gated LEFT JOIN keys USING (layer, table_name)
GROUP BY layer, table_name
