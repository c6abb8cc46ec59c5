WITH cells AS (
    SELECT 'raw_customer' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customer)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_product', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_product)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) FILTER (cell IS NULL) AS n_nulls,
       count(*) FILTER (trim(cell, ' ') = '') AS n_blank
FROM cells
GROUP BY table_name, column_name
