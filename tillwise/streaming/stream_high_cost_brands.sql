SELECT brand, count(*) AS n_items, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(line_revenue), 0)::DECIMAL(38, 2) AS revenue, units >= 100 AS qualifies
FROM clean_lines
WHERE standard_cost > 1500
GROUP BY brand
