SELECT product_id, count(*) AS n_rows, count(DISTINCT raw_product) AS n_versions, count(DISTINCT brand) AS n_brands,
       min(list_price) AS min_price, max(list_price) AS max_price
FROM raw_product
GROUP BY product_id
HAVING count(*) > 1
