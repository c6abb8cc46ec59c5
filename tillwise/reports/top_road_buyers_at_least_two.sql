SELECT customer_id, full_name, count(DISTINCT product_id) AS n_products
FROM clean_lines
WHERE industry = 'IT' AND product_id IN (
    SELECT product_id FROM clean_products
    WHERE product_line = 'Road'
    ORDER BY list_price DESC NULLS LAST, product_id
    LIMIT 5
)
GROUP BY customer_id, full_name
HAVING n_products >= 2
