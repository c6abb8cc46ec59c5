SELECT product_id, brand, sum(quantity)::BIGINT AS units
FROM clean_lines
WHERE standard_cost > 1500
GROUP BY product_id, brand
HAVING sum(quantity) >= 100
