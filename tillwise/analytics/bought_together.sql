WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS popularity
    FROM (SELECT DISTINCT order_id, product_id FROM clean_lines WHERE status = 'Approved')
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders,
       n_orders / a.popularity AS confidence,
       confidence / (b.popularity / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.popularity, b.popularity
HAVING n_orders >= 3
