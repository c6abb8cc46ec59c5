WITH best AS (
    SELECT product_id FROM clean_lines
    WHERE product_line IS NOT NULL
    GROUP BY product_line, product_id
    QUALIFY row_number() OVER (PARTITION BY product_line ORDER BY coalesce(sum(quantity), 0) DESC, product_id) <= 5
)
SELECT product_line, industry, n_products, count(*) AS n_customers
FROM (
    SELECT product_line, industry, count(DISTINCT product_id)::INT AS n_products
    FROM clean_lines SEMI JOIN best USING (product_id)
    GROUP BY product_line, industry, customer_id
)
GROUP BY product_line, industry, n_products
