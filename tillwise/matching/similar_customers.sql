WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS size
    FROM (SELECT DISTINCT customer_id, product_id FROM clean_lines WHERE status = 'Approved')
    QUALIFY size >= 6
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*) AS n_shared,
       n_shared / (a.size + b.size - n_shared) AS similarity
FROM bought a JOIN bought b ON a.product_id = b.product_id AND a.customer_id < b.customer_id
GROUP BY a.customer_id, b.customer_id, a.size, b.size
HAVING 10 * n_shared >= 7 * (a.size + b.size - n_shared)
