SELECT CASE grouping(brand, product_line) WHEN 0 THEN 'line' WHEN 1 THEN 'brand' ELSE 'total' END AS grain,
       brand, product_line, count(DISTINCT order_id) AS n_orders, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(line_revenue), 0)::DECIMAL(38, 2) AS revenue, coalesce(sum(line_margin), 0)::DECIMAL(38, 2) AS margin
FROM clean_lines
WHERE status = 'Approved'
GROUP BY ROLLUP (brand, product_line)
HAVING count(*) > 0
