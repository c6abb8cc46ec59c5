WITH top_brands AS (
    SELECT brand FROM clean_lines
    WHERE brand IS NOT NULL
    GROUP BY brand
    ORDER BY coalesce(sum(quantity), 0) DESC, brand
    LIMIT 3
), states AS (
    SELECT state, sum(valuation) AS state_total, count(valuation) AS state_size
    FROM clean_customer
    GROUP BY state
)
SELECT customer_id, state, valuation, count(DISTINCT order_id) AS n_orders
FROM clean_lines JOIN states USING (state)
WHERE brand IN (SELECT brand FROM top_brands) AND valuation * state_size > state_total
GROUP BY customer_id, state, valuation
