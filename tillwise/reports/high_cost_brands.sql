SELECT brand, sum(quantity)::BIGINT AS units
FROM clean_lines
WHERE standard_cost > 1500
GROUP BY brand
HAVING sum(quantity) >= 100
