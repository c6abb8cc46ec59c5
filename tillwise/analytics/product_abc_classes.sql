WITH earners AS (
    SELECT product_id, sum(line_revenue)::DECIMAL(38, 2) AS revenue
    FROM clean_lines
    WHERE status = 'Approved'
    GROUP BY product_id
    HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(revenue) OVER ranking AS running, sum(revenue) OVER () AS total
    FROM earners
    WINDOW ranking AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, place, running::DOUBLE / total::DOUBLE AS running_share,
       CASE WHEN (running - revenue) * 100 < total * 80 THEN 'A'
            WHEN (running - revenue) * 100 < total * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
