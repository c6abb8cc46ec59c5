SELECT table_name, n_raw, n_raw - n_keys AS n_duplicate, n_keys - n_published AS n_orphan, n_published,
       coalesce(control, 0)::DECIMAL(38, 2) AS control_total
FROM (
    SELECT 'customer' AS table_name, count(*) AS n_raw, count(DISTINCT customer_id) AS n_keys FROM raw_customer
    UNION ALL SELECT 'products', count(*), count(DISTINCT product_id) FROM raw_product
    UNION ALL SELECT 'orders', count(*), count(DISTINCT order_id) FROM raw_orders
    UNION ALL SELECT 'order_items', count(*), count(DISTINCT (order_id, item_no)) FROM raw_order_items
) JOIN (
    SELECT 'customer' AS table_name, count(*) AS n_published, sum(valuation) AS control FROM clean_customer
    UNION ALL SELECT 'products', count(*), sum(list_price) FROM clean_products
    UNION ALL SELECT 'orders', count(*), 0 FROM clean_orders
    UNION ALL SELECT 'order_items', count(*), sum(quantity)::BIGINT FROM clean_items
) USING (table_name)
