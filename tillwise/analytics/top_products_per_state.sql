SELECT state, product_line,
       row_number() OVER (PARTITION BY state, product_line ORDER BY units DESC, product_id)::INT AS place,
       product_id, units
FROM (
    SELECT state, product_line, product_id, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM clean_lines
    WHERE status = 'Approved' AND state IS NOT NULL AND product_line IS NOT NULL
    GROUP BY state, product_line, product_id
)
QUALIFY place <= 5
