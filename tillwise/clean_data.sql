-- Clean data: repeated rows count once, each product id keeps its dearest row, and only
-- orders of known customers and their items of known products count.
WITH clean_customer AS (
    SELECT DISTINCT * FROM raw_customer
), clean_products AS (
    SELECT * FROM raw_product
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY list_price DESC NULLS LAST, brand NULLS LAST, product_line NULLS LAST,
                 product_class NULLS LAST, product_size NULLS LAST, standard_cost NULLS LAST
    ) = 1
), clean_orders AS (
    SELECT DISTINCT * FROM raw_orders
    WHERE customer_id IN (SELECT customer_id FROM raw_customer)
), clean_items AS (
    SELECT DISTINCT * FROM raw_order_items
    WHERE order_id IN (SELECT order_id FROM clean_orders)
      AND product_id IN (SELECT product_id FROM raw_product)
), clean_lines AS (
    SELECT *, quantity::DECIMAL(19, 0) * list_price AS line_revenue,
           quantity::DECIMAL(19, 0) * (list_price - standard_cost) AS line_margin
    FROM (SELECT * EXCLUDE (recorded_at) FROM clean_items)
    JOIN clean_orders USING (order_id)
    JOIN clean_customer USING (customer_id)
    JOIN clean_products USING (product_id)
)
