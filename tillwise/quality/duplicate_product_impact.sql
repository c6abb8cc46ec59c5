WITH sold AS (
    SELECT product_id, sum(quantity)::BIGINT AS units FROM clean_items GROUP BY product_id
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY product_id ORDER BY list_price DESC NULLS LAST,
               brand, product_line, product_class, product_size, standard_cost) AS from_dearest,
           row_number() OVER (PARTITION BY product_id ORDER BY list_price NULLS LAST,
               brand, product_line, product_class, product_size, standard_cost) AS from_cheapest
    FROM (SELECT DISTINCT * FROM raw_product)
)
SELECT brand,
       coalesce(sum(units * list_price) FILTER (from_dearest = 1), 0)::DECIMAL(38, 2) AS revenue_dearest,
       coalesce(sum(units * list_price) FILTER (from_cheapest = 1), 0)::DECIMAL(38, 2) AS revenue_cheapest,
       coalesce(sum(units * list_price), 0)::DECIMAL(38, 2) AS revenue_all_rows
FROM ranked LEFT JOIN sold USING (product_id)
GROUP BY brand
