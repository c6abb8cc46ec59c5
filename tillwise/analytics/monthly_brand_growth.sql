WITH monthly AS (
    SELECT brand, date_trunc('month', order_date)::DATE AS order_month,
           coalesce(sum(line_revenue), 0)::DECIMAL(38, 2) AS revenue
    FROM clean_lines
    WHERE status = 'Approved' AND order_date IS NOT NULL AND brand IS NOT NULL
    GROUP BY brand, order_month
)
SELECT m.brand, m.order_month, m.revenue, coalesce(p.revenue, 0)::DECIMAL(38, 2) AS previous_revenue,
       CASE WHEN p.revenue > 0 THEN (m.revenue - p.revenue)::DOUBLE / p.revenue::DOUBLE END AS growth,
       sum(m.revenue) OVER (PARTITION BY m.brand, year(m.order_month) ORDER BY m.order_month) AS year_to_date
FROM monthly m LEFT JOIN monthly p ON p.brand = m.brand AND p.order_month = m.order_month - INTERVAL 1 MONTH
