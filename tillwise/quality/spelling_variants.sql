WITH spellings AS (
    SELECT column_name, spelling, count(*) AS n_rows
    FROM (
        SELECT 'industry' AS column_name, industry AS spelling FROM raw_customer
        UNION ALL SELECT 'segment', segment FROM raw_customer
        UNION ALL SELECT 'state', state FROM raw_customer
        UNION ALL SELECT 'brand', brand FROM raw_product
        UNION ALL SELECT 'product_line', product_line FROM raw_product
        UNION ALL SELECT 'status', status FROM raw_orders
    )
    WHERE trim(spelling, ' ') <> ''
    GROUP BY column_name, spelling
)
SELECT column_name, spelling,
       first_value(spelling) OVER (
           PARTITION BY column_name, lower(trim(spelling, ' ')) ORDER BY n_rows DESC, spelling
       ) AS standard,
       n_rows
FROM spellings
QUALIFY spelling <> standard
