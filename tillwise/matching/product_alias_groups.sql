WITH RECURSIVE links AS (
    SELECT DISTINCT a.product_id AS source, b.product_id AS target
    FROM raw_product a
    JOIN raw_product b USING (brand, product_line, product_class, product_size, list_price, standard_cost)
    WHERE '' NOT IN (brand, product_line, product_class, product_size)
), reach AS (
    SELECT product_id, product_id AS reached FROM raw_product
    UNION
    SELECT product_id, target FROM reach JOIN links ON source = reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY product_id
