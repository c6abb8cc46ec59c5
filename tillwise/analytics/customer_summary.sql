WITH orders_placed AS (
    SELECT customer_id, count(*) AS n_orders, count(*) FILTER (is_online) AS n_online,
           min(order_date) AS first_order, max(order_date) AS last_order
    FROM clean_orders
    WHERE status = 'Approved'
    GROUP BY customer_id
), by_brand AS (
    SELECT customer_id, brand, coalesce(sum(quantity), 0) AS units, sum(line_revenue) AS revenue
    FROM clean_lines
    WHERE status = 'Approved'
    GROUP BY customer_id, brand
), spending AS (
    SELECT customer_id, sum(revenue) AS revenue,
           first(brand ORDER BY units DESC, brand) FILTER (brand IS NOT NULL) AS top_brand
    FROM by_brand
    GROUP BY customer_id
)
SELECT customer_id, coalesce(n_orders, 0) AS n_orders, coalesce(n_online, 0) AS n_online,
       coalesce(revenue, 0)::DECIMAL(38, 2) AS revenue, first_order, last_order, top_brand
FROM clean_customer LEFT JOIN orders_placed USING (customer_id) LEFT JOIN spending USING (customer_id)
