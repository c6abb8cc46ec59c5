WITH keys AS (
    SELECT 'raw_customer' AS table_name, count(*) AS n, count(DISTINCT t) AS versions
    FROM raw_customer t GROUP BY customer_id
    UNION ALL
    SELECT 'raw_product', count(*), count(DISTINCT t) FROM raw_product t GROUP BY product_id
    UNION ALL
    SELECT 'raw_orders', count(*), count(DISTINCT t) FROM raw_orders t GROUP BY order_id
    UNION ALL
    SELECT 'raw_order_items', count(*), count(DISTINCT t) FROM raw_order_items t GROUP BY order_id, item_no
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_keys,
       coalesce(sum(n - 1), 0)::BIGINT AS n_surplus, coalesce(sum(n - versions), 0)::BIGINT AS n_copies,
       count(*) FILTER (versions > 1) AS n_conflicting_keys
FROM (VALUES ('raw_customer'), ('raw_product'), ('raw_orders'), ('raw_order_items')) AS audited(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
