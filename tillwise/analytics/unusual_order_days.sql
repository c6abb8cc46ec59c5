WITH counts AS (
    SELECT state, order_date, count(*) AS n
    FROM clean_orders JOIN clean_customer USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT state,
           unnest(generate_series(min(order_date) + 56, (SELECT max(order_date) FROM counts), INTERVAL 1 DAY))::DATE AS day
    FROM counts
    GROUP BY state
), compared AS (
    SELECT judged.state, day AS order_date,
           max(coalesce(n, 0)) FILTER (weeks = 0) AS n_orders, median(coalesce(n, 0)) FILTER (weeks > 0) AS usual
    FROM (SELECT *, unnest(range(9))::INT AS weeks FROM judged) AS judged
    LEFT JOIN counts ON counts.state IS NOT DISTINCT FROM judged.state AND counts.order_date = day - 7 * weeks
    GROUP BY judged.state, day
)
SELECT *, (n_orders - usual) / sqrt(greatest(usual, 1)) AS score FROM compared WHERE abs(score) > 4
